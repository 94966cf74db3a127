"""Player valuation: match rows → current rows → players → rates → scores.

The grain hierarchy is player-match → player → team.  Three tables are written
once per input version and then read by every analysis, each taking only the
columns it needs: the current match rows (for teams), the players with their
rates, and the scored players.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import nan_to_null, row_mean, weighted_sum
from touchline.operators.aggregate import latest_per_key, spec_rollup, table_scalar
from touchline.operators.ranking import (
    best_per_group, rank_dimension, top_k, top_n_per_group, within_group_percentiles,
)
from touchline.session import work_dir
from touchline.sources.store import input_version, written_once
from touchline.sources.tables import (
    MATCH_COUNTS, MATCH_IDENTITY, MATCH_RATES, MATCH_SUMMABLE_DOUBLES,
    read_table, table_path,
)

# ---------------------------------------------------------------- match rows


def clean_match_rows(raw: DataFrame) -> DataFrame:
    """Floating NaN becomes NULL, so every later step has one notion of missing."""
    doubles = set(MATCH_SUMMABLE_DOUBLES + MATCH_RATES)
    return raw.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in raw.columns])


# Deliveries of one match with the same ingested_at are ordered by these
# (the fields corrections change) and then by a hash of the whole row, so the
# choice never depends on the order in which rows are read.
DELIVERY_TIEBREAK = ["minutes_played", "goals", "market_value_eur", "assists"]


def delivery_order() -> list[Column]:
    return [F.col("ingested_at").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in DELIVERY_TIEBREAK]


def current_match_rows(raw: DataFrame, clean: bool = True) -> DataFrame:
    """One row per ``(player_id, match_id)``: the delivery with the latest ``ingested_at``.

    Exact repeats collapse because only one row per key survives.
    ``clean`` turns floating NaN into NULL.
    """
    rows = clean_match_rows(raw) if clean else raw
    # The hash leaves out NULLs, so where they are is hashed as well.
    whole_row = F.xxhash64(*rows.columns, *(F.isnull(c) for c in rows.columns))
    return latest_per_key(rows, ["player_id", "match_id"], [*delivery_order(), whole_row])


def by_player_and_match(rows: DataFrame) -> DataFrame:
    """``rows`` spread over tasks in ranges of player and match.

    Choosing current rows then sorts them once, in even parts, and a player's
    rows come out next to each other, so that sums per player are nearly
    complete before they are shuffled.
    """
    return rows.repartitionByRange("player_id", "match_id")


def player_table(spark: SparkSession, base: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """A table made from the match rows alone, written once per version of them."""
    version = input_version(spark, [table_path(base, "player_match_stats")])
    return written_once(spark, f"{work_dir(spark)}/players", name, version, make)


def read_current_match_rows(spark: SparkSession, base: str) -> DataFrame:
    """The current match rows; choosing them takes whole rows, reading them only the columns asked for."""
    return player_table(spark, base, "current_match_rows", lambda: current_match_rows(
        by_player_and_match(read_table(spark, base, "player_match_stats"))))


def match_order() -> Column:
    """Match order used to pick a player's first value: date, then match id."""
    return F.struct(F.col("match_date"), F.col("match_id"))


def rollup_players(current: DataFrame) -> DataFrame:
    """Current match rows → one row per player.

    Identity columns take the first non-NULL value in match order, counting
    stats are summed (0 when all NULL), per-match rates are averaged, and
    ``matches_played`` counts the player's distinct matches.
    """
    return spec_rollup(
        current, ["player_id"], order=match_order(),
        firsts=MATCH_IDENTITY,
        sums=MATCH_COUNTS + MATCH_SUMMABLE_DOUBLES,
        means=MATCH_RATES,
        extra={"matches_played": F.count(F.lit(1)),
               "last_ingested_at": F.max("ingested_at")},
    )


# Per-90 rates: output name → summed column.
PER90 = {
    "goals_p90": "goals", "assists_p90": "assists", "xg_p90": "expected_goals_xg",
    "xa_p90": "expected_assists_xa", "shots_p90": "shots", "shots_on_target_p90": "shots_on_target",
    "key_passes_p90": "key_passes", "successful_dribbles_p90": "successful_dribbles",
    "tackles_p90": "tackles", "interceptions_p90": "interceptions", "clearances_p90": "clearances",
    "blocks_p90": "blocks", "recoveries_p90": "recoveries", "saves_p90": "saves",
    "fouls_committed_p90": "fouls_committed",
}


def _per90(total: Column, minutes: Column) -> Column:
    return F.when(minutes == 0, F.lit(0.0)).otherwise(total.cast("double") / minutes * F.lit(90.0))


def per90_rates(players: DataFrame) -> DataFrame:
    """Adds the fifteen per-90 rates and weighted cards (yellow + 2 × red); 0 with no minutes."""
    m = F.col("minutes_played")
    rates = {name: _per90(F.col(src), m) for name, src in PER90.items()}
    rates["cards_p90"] = _per90(F.col("yellow_cards") + F.lit(2) * F.col("red_cards"), m)
    return players.withColumns(rates)


def rated_players(raw: DataFrame) -> DataFrame:
    """Delivered match rows → players with rates, in one pass that moves match rows only once."""
    return per90_rates(rollup_players(current_match_rows(by_player_and_match(raw))))


def players_with_rates(spark: SparkSession, base: str) -> DataFrame:
    return player_table(spark, base, "rated_players",
                        lambda: rated_players(read_table(spark, base, "player_match_stats")))


# ------------------------------------------------------------------ scoring

# Category → metrics ranked within position (each a per-90 rate or a per-match mean).
CATEGORY_METRICS = {
    "attacking_score": ["goals_p90", "assists_p90", "xg_p90", "xa_p90", "shots_on_target_p90"],
    "creativity_cat_score": ["key_passes_p90", "successful_dribbles_p90", "pass_accuracy"],
    "defensive_score": ["tackles_p90", "interceptions_p90", "clearances_p90", "blocks_p90", "recoveries_p90"],
    "physical_score": ["distance_covered_km", "stamina_score"],
    "reliability_score": ["matches_played", "cards_p90_inverse"],
}
CATEGORIES = list(CATEGORY_METRICS)

# Position weights of the categories, in the order attacking, creativity,
# defensive, physical, reliability.
POSITION_WEIGHTS = {
    "Defender": (0.10, 0.15, 0.45, 0.15, 0.15),
    "Midfielder": (0.25, 0.25, 0.25, 0.10, 0.15),
    "Forward": (0.45, 0.20, 0.05, 0.10, 0.20),
}
# Goalkeepers: shot stopping, distribution (pass accuracy) and reliability.
KEEPER_WEIGHTS = (0.55, 0.20, 0.25)


def value_scores(players: DataFrame) -> DataFrame:
    """Within-position percentiles → five category scores → a 0-100 value score.

    ``players`` holds one row per player with the per-90 rates.  Adds the
    category columns and ``value_score``; unknown positions score NULL.
    """
    max_cards = table_scalar(players, F.max("cards_p90"))
    scored = players.withColumns({
        "cards_p90_inverse": max_cards - F.col("cards_p90"),
        "gk_shot_stopping": F.col("saves_p90") * F.col("save_percentage"),
    })
    metrics = sorted({m for ms in CATEGORY_METRICS.values() for m in ms} | {"gk_shot_stopping"})
    scored = within_group_percentiles(scored, "player_id", "position", metrics)
    scored = scored.withColumns({
        cat: row_mean([m + "_pct" for m in ms]) for cat, ms in CATEGORY_METRICS.items()
    })
    pos = F.col("position")
    score = None
    for name, weights in POSITION_WEIGHTS.items():
        expr = weighted_sum(list(zip(CATEGORIES, weights)))
        score = F.when(pos == name, expr) if score is None else score.when(pos == name, expr)
    keeper = weighted_sum(list(zip(["gk_shot_stopping_pct", "pass_accuracy_pct", "reliability_score"],
                                   KEEPER_WEIGHTS)))
    score = score.when(pos == "Goalkeeper", keeper)
    return scored.withColumn("value_score", score)


def scored_players(spark: SparkSession, base: str) -> DataFrame:
    """Rated players with scores."""
    return player_table(spark, base, "scored_players", lambda: value_scores(players_with_rates(spark, base)))


# ------------------------------------------------------------------ queries


def player_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Current match rows rolled up to one row per player."""
    return players_with_rates(spark, base).drop(*PER90, "cards_p90")


def player_per90(spark: SparkSession, base: str) -> DataFrame:
    """Per-90-minute rates of fifteen counting stats and weighted cards, per player."""
    return players_with_rates(spark, base).select("player_id", "minutes_played", *PER90, "cards_p90")


def player_value_scores(spark: SparkSession, base: str) -> DataFrame:
    """Position-aware category scores and the 0-100 value score of every player."""
    return scored_players(spark, base).select("player_id", "position", *CATEGORIES, "value_score")


def best_player_per_team(scored: DataFrame) -> DataFrame:
    """Each team's highest value score; ties go to the smaller player id."""
    ranked = scored.where(F.col("team").isNotNull() & F.col("value_score").isNotNull())
    best = best_per_group(ranked, ["team"], [("value_score", True), ("player_id", False)])
    return best.select("team", "player_id", "player_name", "position", "value_score", "market_value_eur")


def team_best_player(spark: SparkSession, base: str) -> DataFrame:
    """Who is each team's most valuable player?  Raw match rows to the answer in one plan."""
    return best_player_per_team(scored_players(spark, base))


def leaderboards(scored: DataFrame, overall: int = 15, per_position: int = 8) -> DataFrame:
    """Top players overall and per position by value score, with ordinal ranks."""
    s = scored.where(F.col("value_score").isNotNull())
    order = [("value_score", True), ("player_id", False)]
    cols = ["player_id", "player_name", "team", "position", "value_score"]
    top = (top_k(s, order, overall).select(
        F.lit("overall").alias("board"), F.lit(None).cast("string").alias("position_group"),
        F.col("rank").cast("int").alias("rank"), *cols))
    by_pos = (top_n_per_group(s.where(F.col("position").isNotNull()), ["position"], order, per_position)
              .select(F.lit("position").alias("board"), F.col("position").alias("position_group"),
                      F.col("rank").cast("int").alias("rank"), *cols))
    return top.unionByName(by_pos)


def player_leaderboards(spark: SparkSession, base: str) -> DataFrame:
    """Top 15 overall and top 8 per position by value score."""
    return leaderboards(scored_players(spark, base))


# ------------------------------------------------------------- team tables

TEAM_TOTAL_STATS = [
    "goals", "assists", "shots", "shots_on_target", "expected_goals_xg", "expected_assists_xa",
    "key_passes", "successful_dribbles", "dribbles_attempted", "successful_passes", "total_passes",
    "crosses", "successful_crosses", "tackles", "interceptions", "clearances", "blocks", "recoveries",
    "defensive_actions", "aerial_duels_won", "aerial_duels_lost", "saves", "clean_sheet",
    "goals_conceded", "penalty_saves", "yellow_cards", "red_cards", "fouls_committed",
    "fouls_suffered", "offsides",
]


def team_totals_from(current: DataFrame) -> DataFrame:
    """Current match rows summed per team, with mean pass accuracy and save percentage."""
    return (current.where(F.col("team").isNotNull()).groupBy("team").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TEAM_TOTAL_STATS],
        F.avg("pass_accuracy").alias("avg_pass_accuracy"),
        F.avg("save_percentage").alias("avg_save_percentage")))


def team_totals(spark: SparkSession, base: str) -> DataFrame:
    """Thirty counting stats summed per team over current match rows."""
    return team_totals_from(read_current_match_rows(spark, base))


def team_rates_from(current: DataFrame) -> DataFrame:
    """Per-row means per team: removes playing time as a confound of team sums."""
    return (current.where(F.col("team").isNotNull()).groupBy("team").agg(
        *[F.avg(c).alias(c) for c in TEAM_TOTAL_STATS],
        F.avg("pass_accuracy").alias("avg_pass_accuracy"),
        F.avg("save_percentage").alias("avg_save_percentage"),
        F.avg("market_value_eur").alias("avg_market_value_eur")))


def team_rates(spark: SparkSession, base: str) -> DataFrame:
    """Means over match rows per team of thirty stats, plus mean accuracy and value."""
    return team_rates_from(read_current_match_rows(spark, base))


def team_table_from(players: DataFrame) -> DataFrame:
    """Players → teams; means are means of player means."""
    return (players.where(F.col("team").isNotNull()).groupBy("team").agg(
        F.count(F.lit(1)).alias("squad_size"),
        F.avg("age").alias("avg_age"),
        F.coalesce(F.sum("market_value_eur"), F.lit(0)).alias("total_market_value_eur"),
        F.avg("market_value_eur").alias("avg_market_value_eur"),
        F.sum("goals").alias("total_goals"),
        F.sum("assists").alias("total_assists"),
        F.avg("pass_accuracy").alias("avg_pass_accuracy"),
        F.avg("distance_covered_km").alias("avg_distance_km"),
        F.avg("stamina_score").alias("avg_stamina_score"),
        F.avg("player_rating").alias("avg_player_rating"),
        F.sum("yellow_cards").alias("total_yellow_cards"),
        F.sum("red_cards").alias("total_red_cards"),
        F.sum("player_of_match_awards").alias("total_player_of_match")))


def team_table(spark: SparkSession, base: str) -> DataFrame:
    """Squad size, value totals and means, goal and card totals, mean physical figures per team."""
    return team_table_from(player_rollup(spark, base))


def team_goal_chance(spark: SparkSession, base: str) -> DataFrame:
    """Squad size, squad value once per player, total goals and goals over shots per team."""
    current = read_current_match_rows(spark, base).where(F.col("team").isNotNull())
    players = player_rollup(spark, base).select("player_id", "market_value_eur")
    per_team_player = current.groupBy("team", "player_id").agg(
        F.sum("goals").alias("g"), F.sum("shots").alias("s"))
    valued = per_team_player.join(players, "player_id", "left")
    return valued.groupBy("team").agg(
        F.count(F.lit(1)).alias("team_size"),
        F.coalesce(F.sum("market_value_eur"), F.lit(0)).alias("team_value"),
        F.coalesce(F.sum("g"), F.lit(0)).alias("total_goals"),
        F.try_divide(F.sum("g").cast("double"), F.sum("s").cast("double")).alias("goal_chance"))


# ---------------------------------------------------------- headline tables


def market_value_m(c: str = "market_value_eur") -> Column:
    return F.rint(F.col(c).cast("double") / F.lit(1e6) * F.lit(10.0)) / F.lit(10.0)


def transfer_summary(spark: SparkSession, base: str) -> DataFrame:
    """Players tracked, mean and top value in millions, most valuable player, total goals."""
    return transfer_summary_from(player_rollup(spark, base))


def transfer_summary_from(players: DataFrame) -> DataFrame:
    p = players.withColumn("mv_m", market_value_m())
    return p.agg(
        F.count(F.lit(1)).alias("players"),
        (F.rint(F.avg("mv_m") * F.lit(10.0)) / F.lit(10.0)).alias("avg_mv"),
        F.max("mv_m").alias("max_mv"),
        F.max_by(F.col("player_name"), F.when(
            F.col("market_value_eur").isNotNull(),
            F.struct(F.col("market_value_eur"), -F.col("player_id")))).alias("top_player"),
        F.coalesce(F.sum("goals"), F.lit(0)).alias("total_goals"))


def top_value_players(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 players by market value, and mean value in millions per position."""
    p = player_rollup(spark, base).withColumn("market_value_m", market_value_m())
    top = top_k(p.where(F.col("market_value_eur").isNotNull()),
                [("market_value_eur", True), ("player_id", False)], 10)
    top = top.select(
        F.lit("top10").alias("part"), F.col("rank").cast("int").alias("rank"), "player_id", "player_name",
        "position", "nationality", "club_name", "goals", "assists",
        (F.rint(F.col("player_rating") * F.lit(10.0)) / F.lit(10.0)).alias("avg_rating"),
        "market_value_m", F.lit(None).cast("double").alias("mean_value_m"))
    by_pos = (p.where(F.col("position").isNotNull()).groupBy("position")
              .agg(F.avg("market_value_m").alias("mean_value_m")))
    by_pos = rank_dimension(by_pos, [("mean_value_m", True), ("position", False)])
    by_pos = by_pos.select(
        F.lit("by_position").alias("part"), F.col("rank").cast("int").alias("rank"),
        F.lit(None).cast("long").alias("player_id"), F.lit(None).cast("string").alias("player_name"),
        "position", F.lit(None).cast("string").alias("nationality"),
        F.lit(None).cast("string").alias("club_name"), F.lit(None).cast("long").alias("goals"),
        F.lit(None).cast("long").alias("assists"), F.lit(None).cast("double").alias("avg_rating"),
        F.lit(None).cast("double").alias("market_value_m"), "mean_value_m")
    return top.unionByName(by_pos)


def elite_scorers(spark: SparkSession, base: str) -> DataFrame:
    """Players with at least 10 goals and a market value of at least 50 million."""
    p = player_rollup(spark, base).withColumn("market_value_m", market_value_m())
    return (p.where((F.col("goals") >= 10) & (F.col("market_value_m") >= 50))
            .select("player_id", "player_name", "nationality", "position", "goals", "assists",
                    "market_value_m"))


def player_position_counts(spark: SparkSession, base: str) -> DataFrame:
    """Players per position text, with each position's share of players with a position."""
    p = player_rollup(spark, base).where(F.col("position").isNotNull())
    total = table_scalar(p, F.count(F.lit(1)))
    return (p.groupBy("position").agg(F.count(F.lit(1)).alias("players"))
            .withColumn("share", F.col("players") / total))


def reconcile_totals(spark: SparkSession, base: str) -> DataFrame:
    """Share of players whose supplied tournament totals equal the sum of their match rows."""
    current = read_current_match_rows(spark, base)
    pairs = [("goals", "total_goals_tournament"), ("assists", "total_assists_tournament"),
             ("minutes_played", "total_minutes_tournament")]
    per_player = spec_rollup(current, ["player_id"], order=match_order(),
                             firsts=[t for _, t in pairs], sums=[d for d, _ in pairs])
    counts = per_player.agg(F.count(F.lit(1)).alias("players"), *[
        F.count_if(F.coalesce(F.col(d) == F.col(t), F.lit(False))).alias(d) for d, t in pairs])
    out = counts.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("detail_column"), F.lit(t).alias("total_column"), F.col("players"),
                 F.col(d).alias("matching")) for d, t in pairs])))
    return out.withColumn("pct_matching", F.col("matching") / F.col("players") * F.lit(100.0))


def constant_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Is each identity column constant per player?  Distribution of distinct-value counts."""
    raw = read_table(spark, base, "player_match_stats")
    cols = ["player_name", "team", "position", "age", "nationality", "club_name", "preferred_foot",
            "height_cm", "jersey_number", "market_value_eur"]
    # A player's rows mostly repeat the same identity; only distinct ones are multiplied by the counts.
    identities = raw.select("player_id", *cols).distinct()
    per_player = identities.groupBy("player_id").agg(*[F.countDistinct(c).alias(c) for c in cols])
    long = per_player.unpivot(["player_id"], cols, "column_name", "distinct_values")
    dist = long.groupBy("column_name", "distinct_values").agg(F.count(F.lit(1)).alias("players"))
    worst = long.groupBy("column_name").agg((F.max("distinct_values") <= 1).alias("is_constant"))
    return dist.join(worst, "column_name").select(
        "column_name", F.col("distinct_values").cast("long"), "players", "is_constant")


def distinct_players_approx(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct players and matches per team (HyperLogLog++), exact row counts."""
    raw = read_table(spark, base, "player_match_stats").where(F.col("team").isNotNull())
    return raw.groupBy("team").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("player_id", rsd).alias("players"),
        F.approx_count_distinct("match_id", rsd).alias("matches"))


# -------------------------------------------------------- team comparisons

TEAM_METRICS = ["total_market_value_eur", "total_goals", "avg_pass_accuracy", "avg_player_rating",
                "avg_distance_km"]


def team_radar(spark: SparkSession, base: str, teams: int = 5) -> DataFrame:
    """Five metrics scaled 0-100 across all teams, kept for the most valuable teams."""
    t = team_table(spark, base).select("team", *[F.col(m).cast("double").alias(m) for m in TEAM_METRICS])
    # One scalar subquery carries every bound, so the team table is aggregated once for them.
    bounds = table_scalar(t, F.struct(*[F.min(m).alias("lo_" + m) for m in TEAM_METRICS],
                                      *[F.max(m).alias("hi_" + m) for m in TEAM_METRICS]))
    top = top_k(t, [("total_market_value_eur", True), ("team", False)], teams, rank_col=None)
    cells = []
    for m in TEAM_METRICS:
        lo, hi = bounds["lo_" + m], bounds["hi_" + m]
        cells.append(F.struct(F.lit(m).alias("metric"), F.col(m).alias("raw_value"),
                              (F.try_divide(F.col(m) - lo, hi - lo) * F.lit(100.0)).alias("scaled_value")))
    return top.select("team", F.inline(F.array(*cells)))


def team_compare(spark: SparkSession, base: str, team_a: str | None = None,
                 team_b: str | None = None) -> DataFrame:
    """One team's headline metrics beside another team or the average team.

    The average team weighs every team once.  ``team_a`` defaults to the most
    valuable team.
    """
    t = team_table(spark, base).select("team", *[F.col(m).cast("double").alias(m) for m in TEAM_METRICS])
    avg = table_scalar(t, F.struct(*[F.avg(m).alias(m) for m in TEAM_METRICS]))
    if team_a is None:
        pick_a = table_scalar(t, F.max_by("team", F.struct("total_market_value_eur", F.col("team"))))
    else:
        pick_a = F.lit(team_a)
    a_row = table_scalar(t.where(F.col("team") == pick_a),
                         F.struct(*[F.first(m).alias(m) for m in TEAM_METRICS]))
    if team_b is None:
        b_row = avg
    else:
        b_row = table_scalar(t.where(F.col("team") == F.lit(team_b)),
                             F.struct(*[F.first(m).alias(m) for m in TEAM_METRICS]))
    spark_one = t.sparkSession.range(1)
    cells = [F.struct(F.lit(m).alias("metric"), a_row[m].alias("value_a"), b_row[m].alias("value_b"),
                      (F.try_divide(a_row[m], avg[m]) * F.lit(100.0)).alias("pct_of_avg_a"),
                      (F.try_divide(b_row[m], avg[m]) * F.lit(100.0)).alias("pct_of_avg_b"))
             for m in TEAM_METRICS]
    return spark_one.select(F.inline(F.array(*cells)))


# ------------------------------------------------------- reference SQL (DuckDB)
# Plain-SQL statements of what the queries above return, over views named
# after the raw tables.  Tests compare the Spark plans with them.

_FIRSTS = ",\n".join(
    f"  first({c} ORDER BY match_date, match_id) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in MATCH_IDENTITY)
_SUMS = ",\n".join(f"  coalesce(sum({c}), 0) AS {c}" for c in MATCH_COUNTS + MATCH_SUMMABLE_DOUBLES)
_MEANS = ",\n".join(f"  avg({c}) AS {c}" for c in MATCH_RATES)
_RATES = ",\n".join(
    f"  CASE WHEN minutes_played = 0 THEN 0.0 ELSE CAST({src} AS DOUBLE) / minutes_played * 90 END AS {name}"
    for name, src in PER90.items())

CURRENT_ROWS_SQL = """
cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM player_match_stats)
  QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY ingested_at DESC NULLS LAST,
          minutes_played DESC NULLS LAST, goals DESC NULLS LAST, market_value_eur DESC NULLS LAST,
        assists DESC NULLS LAST) = 1
)"""

PLAYER_ROLLUP_CTE_SQL = CURRENT_ROWS_SQL + """,
players AS (
  SELECT player_id,
""" + _FIRSTS + ",\n" + _SUMS + ",\n" + _MEANS + """,
  count(*) AS matches_played, max(ingested_at) AS last_ingested_at
  FROM cur GROUP BY player_id
),
rated AS (
  SELECT *,
""" + _RATES + """,
  CASE WHEN minutes_played = 0 THEN 0.0
       ELSE CAST(yellow_cards + 2 * red_cards AS DOUBLE) / minutes_played * 90 END AS cards_p90
  FROM players
)"""

_SCORE_METRICS = sorted({m for ms in CATEGORY_METRICS.values() for m in ms} | {"gk_shot_stopping"})
_PCTS = ",\n".join(
    f"  CASE WHEN {m} IS NULL OR position IS NULL THEN NULL ELSE"
    f" (rank() OVER (PARTITION BY position ORDER BY round({m}, 9) ASC NULLS LAST)"
    f" + count({m}) OVER (PARTITION BY position ORDER BY round({m}, 9) ASC NULLS LAST"
    f" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0"
    f" / count({m}) OVER (PARTITION BY position) * 100 END AS {m}_pct"
    for m in _SCORE_METRICS)


def _mean_sql(cols: list[str]) -> str:
    total = " + ".join(["0.0"] + [f"coalesce({c}, 0)" for c in cols])
    present = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in cols)
    return f"CASE WHEN ({present}) = 0 THEN NULL ELSE ({total}) / ({present}) END"


_CATS = ",\n".join(f"  {_mean_sql([m + '_pct' for m in ms])} AS {cat}" for cat, ms in CATEGORY_METRICS.items())


def _weighted_sql(pairs) -> str:
    return " + ".join(f"{c} * {w}" for c, w in pairs)


_VALUE = "  CASE " + " ".join(
    f"WHEN position = '{p}' THEN {_weighted_sql(zip(CATEGORIES, ws))}" for p, ws in POSITION_WEIGHTS.items()
) + (" WHEN position = 'Goalkeeper' THEN "
     + _weighted_sql(zip(["gk_shot_stopping_pct", "pass_accuracy_pct", "reliability_score"], KEEPER_WEIGHTS))
     + " END AS value_score")

SCORED_PLAYERS_CTE_SQL = PLAYER_ROLLUP_CTE_SQL + """,
inputs AS (
  SELECT *, max(cards_p90) OVER () - cards_p90 AS cards_p90_inverse,
         saves_p90 * save_percentage AS gk_shot_stopping
  FROM rated
),
pcts AS (SELECT *,
""" + _PCTS + """
  FROM inputs),
cats AS (SELECT *,
""" + _CATS + """
  FROM pcts),
scored AS (SELECT *,
""" + _VALUE + """
  FROM cats)"""

PLAYER_VALUE_SCORES_SQL = "WITH " + SCORED_PLAYERS_CTE_SQL + """
SELECT player_id, position, attacking_score, creativity_cat_score, defensive_score,
       physical_score, reliability_score, value_score
FROM scored"""

TEAM_BEST_PLAYER_SQL = "WITH " + SCORED_PLAYERS_CTE_SQL + """
SELECT team, player_id, player_name, position, value_score, market_value_eur
FROM scored WHERE team IS NOT NULL AND value_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team ORDER BY value_score DESC, player_id) = 1"""

PLAYER_LEADERBOARDS_SQL = "WITH " + SCORED_PLAYERS_CTE_SQL + """,
s AS (SELECT * FROM scored WHERE value_score IS NOT NULL)
SELECT 'overall' AS board, CAST(NULL AS VARCHAR) AS position_group,
       CAST(row_number() OVER (ORDER BY value_score DESC, player_id) AS INTEGER) AS rank,
       player_id, player_name, team, position, value_score
FROM s QUALIFY rank <= 15
UNION ALL
SELECT 'position', position,
       CAST(row_number() OVER (PARTITION BY position ORDER BY value_score DESC, player_id) AS INTEGER),
       player_id, player_name, team, position, value_score
FROM s WHERE position IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY position ORDER BY value_score DESC, player_id) <= 8"""

PLAYER_PER90_SQL = "WITH " + PLAYER_ROLLUP_CTE_SQL + """
SELECT player_id, minutes_played, """ + ", ".join(PER90) + """, cards_p90 FROM rated"""

_TEAM_SUMS = ", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in TEAM_TOTAL_STATS)
_TEAM_MEANS = ", ".join(f"avg({c}) AS {c}" for c in TEAM_TOTAL_STATS)

TEAM_TOTALS_BODY_SQL = """
SELECT team, """ + _TEAM_SUMS + """,
       avg(pass_accuracy) AS avg_pass_accuracy, avg(save_percentage) AS avg_save_percentage
FROM cur WHERE team IS NOT NULL GROUP BY team"""

TEAM_RATES_BODY_SQL = """
SELECT team, """ + _TEAM_MEANS + """,
       avg(pass_accuracy) AS avg_pass_accuracy, avg(save_percentage) AS avg_save_percentage,
       avg(market_value_eur) AS avg_market_value_eur
FROM cur WHERE team IS NOT NULL GROUP BY team"""

TEAM_TOTALS_SQL = "WITH " + CURRENT_ROWS_SQL + TEAM_TOTALS_BODY_SQL
TEAM_RATES_SQL = "WITH " + CURRENT_ROWS_SQL + TEAM_RATES_BODY_SQL

TEAM_TABLE_CTE_SQL = PLAYER_ROLLUP_CTE_SQL + """,
team_table AS (
  SELECT team, count(*) AS squad_size, avg(age) AS avg_age,
         coalesce(sum(market_value_eur), 0) AS total_market_value_eur,
         avg(market_value_eur) AS avg_market_value_eur,
         sum(goals) AS total_goals, sum(assists) AS total_assists,
         avg(pass_accuracy) AS avg_pass_accuracy, avg(distance_covered_km) AS avg_distance_km,
         avg(stamina_score) AS avg_stamina_score, avg(player_rating) AS avg_player_rating,
         sum(yellow_cards) AS total_yellow_cards, sum(red_cards) AS total_red_cards,
         sum(player_of_match_awards) AS total_player_of_match
  FROM players WHERE team IS NOT NULL GROUP BY team
)"""

TEAM_TABLE_SQL = "WITH " + TEAM_TABLE_CTE_SQL + "\nSELECT * FROM team_table"

TEAM_GOAL_CHANCE_SQL = "WITH " + PLAYER_ROLLUP_CTE_SQL + """,
tp AS (SELECT team, player_id, sum(goals) AS g, sum(shots) AS s
       FROM cur WHERE team IS NOT NULL GROUP BY team, player_id)
SELECT tp.team, count(*) AS team_size, coalesce(sum(p.market_value_eur), 0) AS team_value,
       coalesce(sum(g), 0) AS total_goals,
       CASE WHEN sum(s) = 0 THEN NULL ELSE CAST(sum(g) AS DOUBLE) / sum(s) END AS goal_chance
FROM tp LEFT JOIN players p USING (player_id) GROUP BY tp.team"""

def round_even_sql(expr: str, digits: int) -> str:
    """SQL for scale, round half to even, unscale (the same steps as ``round_even``)."""
    scale = float(10 ** digits)
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale})"


_MV_M = round_even_sql("market_value_eur / 1e6", 1)

TRANSFER_SUMMARY_SQL = "WITH " + PLAYER_ROLLUP_CTE_SQL + """
SELECT count(*) AS players, """ + round_even_sql("avg(" + _MV_M + ")", 1) + """ AS avg_mv,
       max(""" + _MV_M + """) AS max_mv,
       arg_max(player_name, (market_value_eur, -player_id)) FILTER (WHERE market_value_eur IS NOT NULL)
         AS top_player,
       coalesce(sum(goals), 0) AS total_goals
FROM players"""

ELITE_SCORERS_SQL = "WITH " + PLAYER_ROLLUP_CTE_SQL + """
SELECT player_id, player_name, nationality, position, goals, assists, """ + _MV_M + """ AS market_value_m
FROM players WHERE goals >= 10 AND """ + _MV_M + """ >= 50"""

TOP_VALUE_PLAYERS_SQL = "WITH " + PLAYER_ROLLUP_CTE_SQL + """,
p AS (SELECT *, """ + _MV_M + """ AS market_value_m FROM players)
SELECT 'top10' AS part, CAST(row_number() OVER (ORDER BY market_value_eur DESC, player_id) AS INTEGER) AS rank,
       player_id, player_name, position, nationality, club_name, goals, assists,
       """ + round_even_sql("player_rating", 1) + """ AS avg_rating, market_value_m, CAST(NULL AS DOUBLE) AS mean_value_m
FROM p WHERE market_value_eur IS NOT NULL QUALIFY rank <= 10
UNION ALL
SELECT 'by_position', CAST(row_number() OVER (ORDER BY avg(market_value_m) DESC, position) AS INTEGER),
       NULL, NULL, position, NULL, NULL, NULL, NULL, NULL, NULL, avg(market_value_m)
FROM p WHERE position IS NOT NULL GROUP BY position"""

PLAYER_POSITION_COUNTS_SQL = "WITH " + PLAYER_ROLLUP_CTE_SQL + """
SELECT position, count(*) AS players, count(*) / sum(count(*)) OVER () AS share
FROM players WHERE position IS NOT NULL GROUP BY position"""

RECONCILE_TOTALS_SQL = "WITH " + CURRENT_ROWS_SQL + """,
pp AS (
  SELECT player_id,
    coalesce(sum(goals), 0) AS goals, coalesce(sum(assists), 0) AS assists,
    coalesce(sum(minutes_played), 0) AS minutes_played,
    first(total_goals_tournament ORDER BY match_date, match_id) FILTER (WHERE total_goals_tournament IS NOT NULL) AS tg,
    first(total_assists_tournament ORDER BY match_date, match_id) FILTER (WHERE total_assists_tournament IS NOT NULL) AS ta,
    first(total_minutes_tournament ORDER BY match_date, match_id) FILTER (WHERE total_minutes_tournament IS NOT NULL) AS tm
  FROM cur GROUP BY player_id)
SELECT 'goals' AS detail_column, 'total_goals_tournament' AS total_column, count(*) AS players,
       count(*) FILTER (WHERE goals = tg) AS matching,
       count(*) FILTER (WHERE goals = tg) * 100.0 / count(*) AS pct_matching FROM pp
UNION ALL
SELECT 'assists', 'total_assists_tournament', count(*), count(*) FILTER (WHERE assists = ta),
       count(*) FILTER (WHERE assists = ta) * 100.0 / count(*) FROM pp
UNION ALL
SELECT 'minutes_played', 'total_minutes_tournament', count(*), count(*) FILTER (WHERE minutes_played = tm),
       count(*) FILTER (WHERE minutes_played = tm) * 100.0 / count(*) FROM pp"""

_CONSTANT_COLS = ["player_name", "team", "position", "age", "nationality", "club_name", "preferred_foot",
                  "height_cm", "jersey_number", "market_value_eur"]

CONSTANT_PER_KEY_SQL = """
WITH per_player AS (SELECT player_id, """ + ", ".join(
    f"count(DISTINCT {c}) AS {c}" for c in _CONSTANT_COLS) + """ FROM player_match_stats GROUP BY player_id),
long AS (UNPIVOT per_player ON """ + ", ".join(_CONSTANT_COLS) + """ INTO NAME column_name VALUE distinct_values)
SELECT column_name, CAST(distinct_values AS BIGINT) AS distinct_values, count(*) AS players,
       max(max(distinct_values)) OVER (PARTITION BY column_name) <= 1 AS is_constant
FROM long GROUP BY column_name, distinct_values"""

TEAM_RADAR_SQL = "WITH " + TEAM_TABLE_CTE_SQL + """,
t AS (SELECT team, """ + ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in TEAM_METRICS) + """ FROM team_table),
top5 AS (SELECT * FROM t ORDER BY total_market_value_eur DESC, team LIMIT 5),
long AS (UNPIVOT top5 ON """ + ", ".join(TEAM_METRICS) + """ INTO NAME metric VALUE raw_value)
SELECT team, metric, raw_value,
  CASE """ + " ".join(
    f"WHEN metric = '{m}' THEN CASE WHEN (SELECT max({m}) - min({m}) FROM t) = 0 THEN NULL ELSE "
    f"(raw_value - (SELECT min({m}) FROM t)) / ((SELECT max({m}) FROM t) - (SELECT min({m}) FROM t)) * 100 END"
    for m in TEAM_METRICS) + """ END AS scaled_value
FROM long"""

PLAYER_ROLLUP_SQL = "WITH " + PLAYER_ROLLUP_CTE_SQL + "\nSELECT * FROM players"

TEAM_COMPARE_SQL = "WITH " + TEAM_TABLE_CTE_SQL + """,
t AS (SELECT team, """ + ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in TEAM_METRICS) + """ FROM team_table),
a AS (SELECT * FROM t ORDER BY total_market_value_eur DESC NULLS LAST, team DESC LIMIT 1),
av AS (SELECT """ + ", ".join(f"avg({m}) AS {m}" for m in TEAM_METRICS) + """ FROM t)
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, a.{m} AS value_a, av.{m} AS value_b, "
    f"CASE WHEN av.{m} = 0 THEN NULL ELSE a.{m} / av.{m} * 100 END AS pct_of_avg_a, "
    f"CASE WHEN av.{m} = 0 THEN NULL ELSE av.{m} / av.{m} * 100 END AS pct_of_avg_b FROM a, av"
    for m in TEAM_METRICS)
