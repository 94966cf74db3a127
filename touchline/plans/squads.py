"""Squads and players compared: score depth, cheaper alternatives, value history,
the team dashboard sheet and match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import euro_label, thousands_label
from touchline.operators.aggregate import table_scalar
from touchline.operators.quality import group_quantiles
from touchline.operators.ranking import rank_dimension, top_k
from touchline.plans import players as P
from touchline.plans.ingest import MATCH_STATS_INGEST_SQL, match_stats_ingest
from touchline.session import work_dir
from touchline.sources.store import input_version, materialize, publish, read_published
from touchline.sources.tables import table_path

RATES = [*P.PER90, "cards_p90"]


def player_scores_by_team(spark: SparkSession, base: str) -> DataFrame:
    """How deep each squad is: players, and the spread of their value scores."""
    s = P.scored_players(spark, base).where(F.col("team").isNotNull()).select("team", "value_score")
    teams = s.groupBy("team").agg(
        F.count(F.lit(1)).alias("players"), F.count("value_score").alias("scored_players"),
        F.min("value_score").alias("min_score"), F.max("value_score").alias("max_score"))
    quartiles = group_quantiles(s.where(F.col("value_score").isNotNull()), ["team"], "value_score", [0.25, 0.5, 0.75])
    return teams.join(quartiles, "team", "left").select(
        "team", "players", "scored_players", "min_score", F.col("q0").alias("p25"), F.col("q1").alias("median"),
        F.col("q2").alias("p75"), "max_score")


def player_alternatives(spark: SparkSession, base: str, player_id: int | None = None, top: int = 10) -> DataFrame:
    """Cheaper players of the same position whose rates are closest to one player's.

    Rates are scaled by their deviation within the position; one that is
    constant there does not count.  Without ``player_id`` the most valuable
    player with a position is compared.
    """
    rated = P.players_with_rates(spark, base)
    known = rated.where(F.col("position").isNotNull() & F.col("market_value_eur").isNotNull())
    if player_id is not None:
        known = known.where(F.col("player_id") == player_id)
    chosen = table_scalar(known, F.max_by(F.struct("position", "market_value_eur", *RATES),
                                          F.struct("market_value_eur", -F.col("player_id"))))
    group = rated.where(F.col("position") == chosen["position"])
    spread = table_scalar(group, F.struct(*[
        F.when(F.min(r) < F.max(r), F.stddev_samp(r)).alias(r) for r in RATES]))
    squares = [F.coalesce(F.pow((F.col(r) - chosen[r]) / spread[r], 2), F.lit(0.0)) for r in RATES]
    near = group.where(F.col("market_value_eur") < chosen["market_value_eur"]).select(
        "player_id", "player_name", "team", "market_value_eur",
        (chosen["market_value_eur"] - F.col("market_value_eur")).alias("saving_eur"),
        F.sqrt(sum(squares, F.lit(0.0))).alias("distance"))
    best = top_k(near, [("distance", False), ("player_id", False)], top)
    return best.select(F.col("rank").cast("int").alias("rank"), *near.columns)


def team_dashboard_sheet(spark: SparkSession, base: str) -> DataFrame:
    """The team dashboard's rows, most valuable squad first, with labels ready to show."""
    t = rank_dimension(P.team_table(spark, base), [("total_market_value_eur", True), ("team", False)])
    return t.select("team", "rank", "total_market_value_eur", euro_label("total_market_value_eur").alias("value_label"),
                    "total_goals", thousands_label("total_goals").alias("goals_label"), "avg_pass_accuracy",
                    (F.col("total_yellow_cards") + F.col("total_red_cards")).alias("total_cards"))


def player_value_history(spark: SparkSession, base: str) -> DataFrame:
    """One dated period per market value of a player, with the change from the one before.

    Rows without a value neither start nor end a period.
    """
    rows = match_stats_ingest(spark, base).where(F.col("market_value_eur").isNotNull())
    in_order = Window.partitionBy("player_id").orderBy("match_date", "match_id")
    before = F.lag("market_value_eur").over(in_order)
    moved = rows.select("player_id", "match_id", "match_date", "market_value_eur",
                        (before.isNull() | (before != F.col("market_value_eur"))).cast("int").alias("starts"))
    periods = moved.withColumn("period_no", F.sum("starts").over(in_order).cast("int")).groupBy(
        "player_id", "period_no").agg(
        F.first("market_value_eur").alias("market_value_eur"), F.min("match_date").alias("valid_from"),
        F.count(F.lit(1)).alias("matches"))
    by_period = Window.partitionBy("player_id").orderBy("period_no")
    previous = F.lag("market_value_eur").over(by_period)
    return periods.select(
        "player_id", "period_no", "market_value_eur", "valid_from",
        F.lead("valid_from").over(by_period).alias("valid_to"), "matches",
        (F.try_divide((F.col("market_value_eur") - previous).cast("double"), previous.cast("double"))
         * F.lit(100.0)).alias("change_pct"))


def match_scores(rows: DataFrame) -> DataFrame:
    """One row per match: how many teams its rows name, and the first and last of them with their goals."""
    sides = rows.where(F.col("team").isNotNull()).groupBy("match_id", "team").agg(
        F.coalesce(F.sum("goals"), F.lit(0)).alias("goals"))
    side = F.struct("team", "goals")
    return sides.groupBy("match_id").agg(F.count(F.lit(1)).alias("teams"), F.min(side).alias("a"), F.max(side).alias("b"))


def match_results_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every match's score from its player rows, then each team's record and rank.

    Writes one result per match of two teams, and sets other matches aside.
    """
    root = root or f"{work_dir(spark)}/match_results"
    version = input_version(spark, [table_path(base, "player_match_stats")])
    rows = match_stats_ingest(spark, base)
    scores = materialize(match_scores(rows), "match-scores")
    two = F.col("teams") == 2
    publish(scores.where(two).select("match_id", F.col("a.team").alias("team_a"), F.col("a.goals").alias("goals_a"),
                                     F.col("b.team").alias("team_b"), F.col("b.goals").alias("goals_b")),
            root, "results", version)
    # A match whose rows name no team at all is set aside as well.
    counted = scores.where(two).select("match_id")
    publish(rows.select("match_id").distinct().join(counted, "match_id", "left_anti")
            .join(scores.select("match_id", "teams"), "match_id", "left").na.fill(0, ["teams"]),
            root, "set_aside", version)
    results = read_published(spark, root, "results", version)

    def side(own: str, other: str):
        return F.struct(F.col(f"team_{own}").alias("team"), F.col(f"goals_{own}").alias("scored"),
                        F.col(f"goals_{other}").alias("against"))

    sides = results.select(F.inline(F.array(side("a", "b"), side("b", "a"))))
    diff = F.col("scored") - F.col("against")
    record = sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(diff > 0).alias("wins"), F.count_if(diff == 0).alias("draws"),
        F.count_if(diff < 0).alias("losses"), F.sum("scored").alias("goals_for"), F.sum("against").alias("goals_against"))
    record = record.withColumns({"goal_diff": F.col("goals_for") - F.col("goals_against"),
                                 "points": F.lit(3) * F.col("wins") + F.col("draws")})
    return rank_dimension(record, [("points", True), ("goal_diff", True), ("goals_for", True), ("team", False)])


# ------------------------------------------------------- reference SQL (DuckDB)

PLAYER_SCORES_BY_TEAM_SQL = "WITH " + P.SCORED_PLAYERS_CTE_SQL + """
SELECT team, count(*) AS players, count(value_score) AS scored_players, min(value_score) AS min_score,
       quantile_cont(value_score, 0.25) AS p25, quantile_cont(value_score, 0.5) AS median,
       quantile_cont(value_score, 0.75) AS p75, max(value_score) AS max_score
FROM scored WHERE team IS NOT NULL GROUP BY team"""

PLAYER_ALTERNATIVES_SQL = "WITH " + P.PLAYER_ROLLUP_CTE_SQL + """,
c AS (SELECT * FROM rated WHERE position IS NOT NULL AND market_value_eur IS NOT NULL
      ORDER BY market_value_eur DESC, player_id LIMIT 1),
g AS (SELECT rated.* FROM rated, c WHERE rated.position = c.position),
sd AS (SELECT """ + ", ".join(f"CASE WHEN min({r}) < max({r}) THEN stddev_samp({r}) END AS {r}" for r in RATES) + """ FROM g),
d AS (SELECT g.player_id, g.player_name, g.team, g.market_value_eur,
             c.market_value_eur - g.market_value_eur AS saving_eur,
             sqrt(""" + " + ".join(f"coalesce(pow((g.{r} - c.{r}) / sd.{r}, 2), 0)" for r in RATES) + """) AS distance
      FROM g, c, sd WHERE g.market_value_eur < c.market_value_eur)
SELECT CAST(row_number() OVER (ORDER BY distance, player_id) AS INTEGER) AS rank, * FROM d QUALIFY rank <= 10"""

TEAM_DASHBOARD_SHEET_SQL = "WITH " + P.TEAM_TABLE_CTE_SQL + """
SELECT team, CAST(row_number() OVER (ORDER BY total_market_value_eur DESC, team) AS INTEGER) AS rank,
       total_market_value_eur,
       CASE WHEN total_market_value_eur >= 1000000
            THEN '€' || ((total_market_value_eur + 50000) // 1000000) || '.' ||
                 (((total_market_value_eur + 50000) // 100000) % 10) || 'M'
            WHEN total_market_value_eur >= 1000 THEN '€' || ((total_market_value_eur + 500) // 1000) || 'K'
            ELSE '€' || total_market_value_eur END AS value_label,
       total_goals, format('{:,}', CAST(total_goals AS BIGINT)) AS goals_label, avg_pass_accuracy,
       total_yellow_cards + total_red_cards AS total_cards
FROM team_table"""

PLAYER_VALUE_HISTORY_SQL = "WITH published AS (" + MATCH_STATS_INGEST_SQL + """),
m AS (SELECT *, lag(market_value_eur) OVER w IS DISTINCT FROM market_value_eur AS starts
      FROM published WHERE market_value_eur IS NOT NULL
      WINDOW w AS (PARTITION BY player_id ORDER BY match_date, match_id)),
n AS (SELECT *, CAST(count(*) FILTER (WHERE starts) OVER (PARTITION BY player_id ORDER BY match_date, match_id)
                     AS INTEGER) AS period_no FROM m),
p AS (SELECT player_id, period_no, min(market_value_eur) AS market_value_eur, min(match_date) AS valid_from,
             count(*) AS matches FROM n GROUP BY player_id, period_no)
SELECT player_id, period_no, market_value_eur, valid_from, lead(valid_from) OVER v AS valid_to, matches,
       (market_value_eur - lag(market_value_eur) OVER v) * 100.0 / nullif(lag(market_value_eur) OVER v, 0) AS change_pct
FROM p WINDOW v AS (PARTITION BY player_id ORDER BY period_no)"""

MATCH_RESULTS_RUN_SQL = "WITH published AS (" + MATCH_STATS_INGEST_SQL + """),
s AS (SELECT match_id, team, coalesce(sum(goals), 0) AS goals, count(*) OVER (PARTITION BY match_id) AS teams
      FROM published WHERE team IS NOT NULL GROUP BY match_id, team),
r AS (SELECT a.team, a.goals AS f, b.goals AS g FROM s a JOIN s b ON a.match_id = b.match_id AND a.team <> b.team
      WHERE a.teams = 2),
t AS (SELECT team, count(*) AS played, count(*) FILTER (WHERE f > g) AS wins, count(*) FILTER (WHERE f = g) AS draws,
             count(*) FILTER (WHERE f < g) AS losses, sum(f) AS goals_for, sum(g) AS goals_against,
             sum(f) - sum(g) AS goal_diff FROM r GROUP BY team)
SELECT *, 3 * wins + draws AS points,
       CAST(row_number() OVER (ORDER BY 3 * wins + draws DESC, goal_diff DESC, goals_for DESC, team) AS INTEGER) AS rank
FROM t"""
