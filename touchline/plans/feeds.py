"""League feed: ingest landed payloads, flatten teams, standings and rosters,
join them, and summarise standings and rosters.

Flattening is a chain of ``explode``s over the declared nested schema; absent
fields fall back to defaults with ``coalesce`` and repeated stat names are
resolved with ``filter`` + ``try_element_at`` (the last one wins).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import round_even
from touchline.operators.ranking import rank_dimension
from touchline.operators.stats import corr_long
from touchline.plans.player_stats import corr_long_sql
from touchline.sources.csv_io import KEEP_TEXT
from touchline.sources.feeds import BY_ENDPOINT, ENDPOINTS, classify, is_one_object, latest_status, parse_body
from touchline.sources.store import input_version, publish, written_once
from touchline.sources.tables import read_table, table_path
from touchline.session import work_dir

STATUS_COLUMNS = ["payload_id", "endpoint", "league_id", "request_team_id", "fetched_at", "status", "reason"]


def feed_table(spark: SparkSession, base: str, name: str, root: str | None = None) -> DataFrame:
    """A table made from the landed payloads, written once per version of them.

    ``payloads`` holds all of them judged and laid out by endpoint, so the raw table is read once and each
    table below reads the bodies of its endpoint alone.  ``payload_status`` has the status of every payload
    without its body; ``teams``, ``standings`` and ``rosters`` are the flattened current payloads.
    """
    flatten = {"teams": flatten_teams, "standings": flatten_standings, "rosters": flatten_rosters}

    def make() -> DataFrame:
        if name == "payloads":
            known = F.when(F.col("endpoint").isin(*ENDPOINTS), F.col("endpoint")).otherwise(F.lit("other"))
            return classify(read_table(spark, base, "feed_payloads")).withColumn(BY_ENDPOINT, known)
        if name == "payload_status":
            return latest_status(feed_table(spark, base, "payloads", root)).select(*STATUS_COLUMNS)
        return flatten[name](current_payloads(spark, base, root))

    version = input_version(spark, [table_path(base, "feed_payloads")])
    return written_once(spark, root or f"{work_dir(spark)}/feed", name, version, make,
                        [BY_ENDPOINT] if name == "payloads" else None)


def current_payloads(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The latest good payload of every request."""
    current = feed_table(spark, base, "payload_status", root).where("status = 'current'").select("payload_id")
    return feed_table(spark, base, "payloads", root).join(current, "payload_id", "left_semi")


# -------------------------------------------------------------- flatteners


def flatten_teams(current: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per team of the first sport's first league; colour and logo default to ''.

    ``keep`` names payload columns carried onto every row (a payload id, say).
    """
    teams = parse_body(current, "teams").select(
        *keep, "league_id", F.explode(F.get(F.get("doc.sports", F.lit(0))["leagues"], F.lit(0))["teams"]).alias("t"))
    t = F.col("t.team")
    return teams.select(
        *keep, "league_id", t["id"].alias("team_id"), t["abbreviation"].alias("abbreviation"),
        t["displayName"].alias("display_name"), t["shortDisplayName"].alias("short_name"),
        t["location"].alias("location"), t["name"].alias("nickname"),
        F.coalesce(t["color"], F.lit("")).alias("color"),
        F.coalesce(F.try_element_at(t["logos"], F.lit(1))["href"], F.lit("")).alias("logo_url"))


STAT_COLUMNS = {"wins": "wins", "losses": "losses", "ties": "ties", "win_pct": "winPercent",
                "points_for": "pointsFor", "points_against": "pointsAgainst"}


def stat_value(stats: Column, name: str) -> Column:
    """Value of the last stat called ``name`` in a name/value list (NULL when absent)."""
    return F.try_element_at(F.filter(stats, lambda s: s["name"] == F.lit(name)), F.lit(-1))["value"]


def flatten_standings(current: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conference → division → entry, with the named stats as columns."""
    conf = parse_body(current, "standings").select(*keep, "league_id", F.explode("doc.children").alias("c"))
    div = conf.select(*keep, "league_id", F.col("c.name").alias("conference"), F.explode("c.children").alias("d"))
    ent = div.select(*keep, "league_id", "conference", F.col("d.name").alias("division"),
                     F.explode("d.standings.entries").alias("e"))
    stats = F.col("e.stats")
    cols = {k: F.coalesce(stat_value(stats, src), F.lit(0.0)).alias(k) for k, src in STAT_COLUMNS.items()}
    return ent.select(*keep, "league_id", F.col("e.team.id").alias("team_id"), F.col("e.team.abbreviation").alias("team_abbr"),
                      "conference", "division", *cols.values(), stat_value(stats, "streak").alias("streak"))


def flatten_rosters(current: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per athlete of every group, tagged with the requested team."""
    groups = parse_body(current, "roster").select(
        *keep, F.col("request_team_id").alias("team_id"), F.explode("doc.athletes").alias("g"))
    items = groups.select(*keep, "team_id", F.explode("g.items").alias("a"))
    a = F.col("a")
    return items.select(
        *keep, a["id"].alias("player_id"), "team_id", F.coalesce(a["fullName"], F.lit("")).alias("full_name"),
        F.coalesce(a["position"]["abbreviation"], F.lit("")).alias("position"),
        F.coalesce(a["jersey"], F.lit("")).alias("jersey"), a["age"].alias("age"),
        a["experience"]["years"].alias("experience"),
        F.coalesce(a["college"]["name"], F.lit("")).alias("college"))


def flatten_simple_rosters(current: DataFrame, min_ppg: float | None = None) -> DataFrame:
    """Team-season player records as rows with their nested stats lifted into columns."""
    recs = parse_body(current, "simple_roster").select(
        F.col("doc.team").alias("team"), F.col("doc.season").alias("season"), F.explode("doc.players").alias("p"))
    out = recs.select("team", "season", F.col("p.name").alias("name"), F.col("p.position").alias("position"),
                      F.col("p.age").alias("age"), *[F.col(f"p.stats.{k}").alias(k) for k in ("ppg", "rpg", "apg", "per")])
    return out if min_ppg is None else out.where(F.col("ppg") > F.lit(float(min_ppg)))


# ----------------------------------------------------------------- queries


def feed_teams(spark: SparkSession, base: str) -> DataFrame:
    """Current teams payloads flattened to one row per team."""
    return feed_table(spark, base, "teams")


def feed_standings(spark: SparkSession, base: str) -> DataFrame:
    """Current standings payloads flattened to one row per team entry."""
    return feed_table(spark, base, "standings")


def feed_rosters(spark: SparkSession, base: str) -> DataFrame:
    """All current roster payloads stacked, one row per athlete."""
    return feed_table(spark, base, "rosters")


def simple_roster_flatten(spark: SparkSession, base: str, min_ppg: float | None = None) -> DataFrame:
    """Nested team-season player records as rows, optionally only ppg above ``min_ppg``."""
    return flatten_simple_rosters(current_payloads(spark, base), min_ppg)


def feed_ingest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Ingest job: classify, quarantine failures, keep the latest good payload per request,
    and write the quarantine and the flattened teams, standings and rosters tables.

    Tables are written once per input version, so a rerun or a restart after
    a stop produces the same tables without repeats.
    """
    for name in ("teams", "standings", "rosters"):
        feed_table(spark, base, name, root)
    version = input_version(spark, [table_path(base, "feed_payloads")])
    written_once(spark, root or f"{work_dir(spark)}/feed", "quarantine", version,
                 lambda: feed_table(spark, base, "payloads", root).where("not accepted").drop("accepted", BY_ENDPOINT))
    return feed_table(spark, base, "payload_status", root)


def _kind(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (F.when(t.startswith("OBJECT"), F.lit("object")).when(t.startswith("ARRAY"), F.lit("array"))
            .when(t == "STRING", F.lit("string")).when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "VOID", F.lit("null")).otherwise(F.lit("number")))


def shape_profile(payloads: DataFrame) -> DataFrame:
    """Per endpoint and top-level key: kind, frequency, mean array length and child keys.

    Bodies are parsed once into Spark's variant type; only bodies that are JSON
    objects take part.
    """
    parsed = payloads.where(is_one_object("body")).select("endpoint", F.try_parse_json("body").alias("v"))
    objs = parsed.where(F.schema_of_variant("v").startswith("OBJECT"))
    kv = objs.select("endpoint", F.explode(F.col("v").cast("map<string,variant>")).alias("key", "val"))
    arr = F.col("val").try_cast("array<variant>")
    children = (F.when(F.col("kind") == "object", F.map_keys(F.col("val").try_cast("map<string,variant>")))
                .when(F.col("kind") == "array", F.flatten(F.transform(
                    F.filter(arr, lambda e: F.schema_of_variant(e).startswith("OBJECT")),
                    lambda e: F.map_keys(e.try_cast("map<string,variant>"))))))
    typed = kv.withColumn("kind", _kind(F.col("val"))).select(
        "endpoint", "key", "kind", F.when(F.col("kind") == "array", F.size(arr)).alias("length"),
        children.alias("children"))
    base = typed.groupBy("endpoint", "key", "kind").agg(F.count(F.lit(1)).alias("payloads"),
                                                        F.avg("length").alias("avg_length"))
    # Child key names are bounded by the width of the payload schema, not by the data volume.
    names = (typed.select("endpoint", "key", "kind", F.explode("children").alias("child")).distinct()
             .groupBy("endpoint", "key", "kind").agg(F.array_sort(F.collect_list("child")).alias("child_keys")))
    out = base.join(names, ["endpoint", "key", "kind"], "left")
    return out.withColumn("child_keys", F.coalesce("child_keys", F.array().cast("array<string>")))


def feed_shape_profile(spark: SparkSession, base: str) -> DataFrame:
    """The shape of landed payloads: kinds, frequencies, array lengths and child keys per top-level key."""
    return shape_profile(read_table(spark, base, "feed_payloads"))


def enrich_rosters(rosters: DataFrame, teams: DataFrame, standings: DataFrame) -> DataFrame:
    """Rosters with team details and standings; unmatched athletes keep NULLs."""
    t = teams.select("team_id", "display_name", "abbreviation", "location")
    s = standings.select("team_id", "conference", "division", "wins", "losses", "win_pct")
    return (rosters.join(t, "team_id", "left").join(s, "team_id", "left")
            .select("player_id", "team_id", "full_name", "position", "age", "experience", "college",
                    "display_name", "abbreviation", "location", "conference", "division", "wins", "losses",
                    "win_pct"))


def feed_player_enriched(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every rostered athlete with team details and standings; exported as headered CSV."""
    root = root or f"{work_dir(spark)}/feed"
    teams, standings = feed_teams(spark, base), feed_standings(spark, base)
    enriched = enrich_rosters(feed_rosters(spark, base), teams, standings)
    version = input_version(spark, [table_path(base, "feed_payloads")])
    teams_with_standings = teams.join(standings.drop("league_id"), "team_id", "left")
    publish(teams_with_standings, f"{root}/export", "teams_with_standings", version, fmt="csv", **KEEP_TEXT)
    publish(enriched, f"{root}/export", "rosters_enriched", version, fmt="csv", **KEEP_TEXT)
    return enriched


def teams_with_standings(spark: SparkSession, base: str) -> DataFrame:
    return feed_teams(spark, base).join(feed_standings(spark, base), ["league_id", "team_id"], "inner")


def standings_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean standings per conference and per division (rounded to 2 places)."""
    ts = teams_with_standings(spark, base)

    def r2(c: str) -> Column:
        return round_even(F.avg(c), 2)

    conf = ts.groupBy("league_id", "conference").agg(
        r2("wins").alias("avg_wins"), r2("losses").alias("avg_losses"), r2("win_pct").alias("avg_win_pct"),
        r2("points_for").alias("avg_pts_for"), r2("points_against").alias("avg_pts_against"))
    div = ts.groupBy("league_id", "conference", "division").agg(
        r2("wins").alias("avg_wins"), r2("win_pct").alias("avg_win_pct"))
    none = F.lit(None).cast("double")
    return conf.select(F.lit("conference").alias("level"), "league_id", "conference",
                       F.lit(None).cast("string").alias("division"), "avg_wins", "avg_losses", "avg_win_pct",
                       "avg_pts_for", "avg_pts_against").unionByName(
        div.select(F.lit("division").alias("level"), "league_id", "conference", "division", "avg_wins",
                   none.alias("avg_losses"), "avg_win_pct", none.alias("avg_pts_for"), none.alias("avg_pts_against")))


def team_standings_ranked(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Teams ranked by win rate and by point differential within their league."""
    ts = teams_with_standings(spark, base).select(
        "league_id", "team_id", "display_name", "win_pct",
        (F.col("points_for") - F.col("points_against")).alias("point_diff"))
    ranked = rank_dimension(ts, [("win_pct", True), ("team_id", False)], "win_rank", ["league_id"])
    ranked = rank_dimension(ranked, [("point_diff", True), ("team_id", False)], "diff_rank", ["league_id"])
    return ranked.withColumn("in_top10", F.col("win_rank") <= top)


def roster_summary(spark: SparkSession, base: str) -> DataFrame:
    """Roster size, mean age and experience per team; athletes per position."""
    r = feed_rosters(spark, base)
    team = r.groupBy("team_id").agg(
        F.count("player_id").alias("roster_size"), round_even(F.avg("age"), 1).alias("avg_age"),
        round_even(F.avg("experience"), 1).alias("avg_experience"))
    pos = r.where(F.col("position").isNotNull()).groupBy("position").agg(F.count(F.lit(1)).alias("count"))
    return team.select(F.lit("team").alias("part"), "team_id", "roster_size", "avg_age", "avg_experience",
                       F.lit(None).cast("string").alias("position"), F.lit(None).cast("long").alias("count")
                       ).unionByName(pos.select(
        F.lit("position").alias("part"), F.lit(None).cast("string").alias("team_id"),
        F.lit(None).cast("long").alias("roster_size"), F.lit(None).cast("double").alias("avg_age"),
        F.lit(None).cast("double").alias("avg_experience"), "position", "count"))


def experience_vs_wins(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of win rate with rounded team mean age and experience."""
    e = enrich_rosters(feed_rosters(spark, base), feed_teams(spark, base), feed_standings(spark, base))
    per_team = e.where(F.col("win_pct").isNotNull()).groupBy("team_id").agg(
        F.first("win_pct").alias("win_pct"), round_even(F.avg("age"), 2).alias("avg_age"),
        round_even(F.avg("experience"), 2).alias("avg_exp"))
    return corr_long(per_team, ["win_pct", "avg_age", "avg_exp"])


# ------------------------------------------------------- reference SQL (DuckDB)

FEED_STATUS_CTE_SQL = """
cls AS (
  SELECT *, CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'not a JSON object'
                 WHEN NOT list_contains(json_keys(body), CASE endpoint WHEN 'teams' THEN 'sports'
                      WHEN 'standings' THEN 'children' WHEN 'roster' THEN 'athletes'
                      WHEN 'simple_roster' THEN 'players' WHEN 'season_board' THEN 'raw' END)
                 THEN 'missing top-level field ' || CASE endpoint WHEN 'teams' THEN 'sports'
                      WHEN 'standings' THEN 'children' WHEN 'roster' THEN 'athletes'
                      WHEN 'simple_roster' THEN 'players' WHEN 'season_board' THEN 'raw' END END AS reason
  FROM feed_payloads),
st AS (
  SELECT payload_id, endpoint, league_id, request_team_id, fetched_at,
         CASE WHEN reason IS NOT NULL THEN 'rejected'
              WHEN row_number() OVER (PARTITION BY endpoint, league_id, request_team_id, reason IS NULL
                                      ORDER BY fetched_at DESC, payload_id DESC) = 1 THEN 'current'
              ELSE 'superseded' END AS status, reason, body
  FROM cls),
cur AS (SELECT * FROM st WHERE status = 'current')"""

FEED_INGEST_SQL = "WITH " + FEED_STATUS_CTE_SQL + """
SELECT payload_id, endpoint, league_id, request_team_id, fetched_at, status, reason FROM st"""

FEED_TEAMS_CTE_SQL = FEED_STATUS_CTE_SQL + """,
tm AS (
  SELECT league_id, unnest(json_extract(body, '$.sports[0].leagues[0].teams[*].team')) AS t
  FROM cur WHERE endpoint = 'teams'),
teams AS (
  SELECT league_id, t->>'id' AS team_id, t->>'abbreviation' AS abbreviation, t->>'displayName' AS display_name,
         t->>'shortDisplayName' AS short_name, t->>'location' AS location, t->>'name' AS nickname,
         coalesce(t->>'color', '') AS color, coalesce(t->>'$.logos[0].href', '') AS logo_url
  FROM tm)"""

FEED_TEAMS_SQL = "WITH " + FEED_TEAMS_CTE_SQL + "\nSELECT * FROM teams"


def _stat_sql(name: str) -> str:
    return (f"(list_filter(CAST(e->'stats' AS JSON[]), lambda s: (s->>'name') = '{name}')[-1])->>'value'")


FEED_STANDINGS_CTE_SQL = FEED_TEAMS_CTE_SQL + """,
cf AS (SELECT league_id, unnest(CAST(body->'children' AS JSON[])) AS c FROM cur WHERE endpoint = 'standings'),
dv AS (SELECT league_id, c->>'name' AS conference, unnest(CAST(c->'children' AS JSON[])) AS d FROM cf),
en AS (SELECT league_id, conference, d->>'name' AS division,
              unnest(CAST(d->'$.standings.entries' AS JSON[])) AS e FROM dv),
standings AS (
  SELECT league_id, e->>'$.team.id' AS team_id, e->>'$.team.abbreviation' AS team_abbr, conference, division,
""" + ",\n".join(f"         coalesce(CAST({_stat_sql(src)} AS DOUBLE), 0.0) AS {k}" for k, src in STAT_COLUMNS.items()) + """,
         CAST(""" + _stat_sql("streak") + """ AS DOUBLE) AS streak
  FROM en)"""

FEED_STANDINGS_SQL = "WITH " + FEED_STANDINGS_CTE_SQL + "\nSELECT * FROM standings"

FEED_ROSTERS_CTE_SQL = FEED_STANDINGS_CTE_SQL + """,
gr AS (SELECT request_team_id AS team_id, unnest(CAST(body->'athletes' AS JSON[])) AS g FROM cur WHERE endpoint = 'roster'),
it AS (SELECT team_id, unnest(CAST(g->'items' AS JSON[])) AS a FROM gr),
rosters AS (
  SELECT a->>'id' AS player_id, team_id, coalesce(a->>'fullName', '') AS full_name,
         coalesce(a->>'$.position.abbreviation', '') AS position, coalesce(a->>'jersey', '') AS jersey,
         CAST(a->>'age' AS INTEGER) AS age, CAST(a->>'$.experience.years' AS INTEGER) AS experience,
         coalesce(a->>'$.college.name', '') AS college
  FROM it)"""

FEED_ROSTERS_SQL = "WITH " + FEED_ROSTERS_CTE_SQL + "\nSELECT * FROM rosters"

ENRICHED_CTE_SQL = FEED_ROSTERS_CTE_SQL + """,
enriched AS (
  SELECT r.player_id, r.team_id, r.full_name, r.position, r.age, r.experience, r.college,
         t.display_name, t.abbreviation, t.location, s.conference, s.division, s.wins, s.losses, s.win_pct
  FROM rosters r LEFT JOIN teams t ON t.team_id = r.team_id LEFT JOIN standings s ON s.team_id = r.team_id)"""

FEED_PLAYER_ENRICHED_SQL = "WITH " + ENRICHED_CTE_SQL + "\nSELECT * FROM enriched"

SIMPLE_ROSTER_FLATTEN_SQL = "WITH " + FEED_STATUS_CTE_SQL + """,
rec AS (SELECT body->>'team' AS team, CAST(body->>'season' AS INTEGER) AS season,
               unnest(CAST(body->'players' AS JSON[])) AS p FROM cur WHERE endpoint = 'simple_roster')
SELECT team, season, p->>'name' AS name, p->>'position' AS position, CAST(p->>'age' AS INTEGER) AS age,
       CAST(p->>'$.stats.ppg' AS DOUBLE) AS ppg, CAST(p->>'$.stats.rpg' AS DOUBLE) AS rpg,
       CAST(p->>'$.stats.apg' AS DOUBLE) AS apg, CAST(p->>'$.stats.per' AS DOUBLE) AS per
FROM rec"""

_R2 = "round_even(avg({c}) * 100.0, 0) / 100.0"

STANDINGS_SUMMARY_SQL = "WITH " + FEED_STANDINGS_CTE_SQL + """,
ts AS (SELECT * FROM teams JOIN standings USING (league_id, team_id))
SELECT 'conference' AS level, league_id, conference, CAST(NULL AS VARCHAR) AS division,
       """ + ", ".join(_R2.format(c=c) + f" AS {n}" for c, n in [
    ("wins", "avg_wins"), ("losses", "avg_losses"), ("win_pct", "avg_win_pct"), ("points_for", "avg_pts_for"),
    ("points_against", "avg_pts_against")]) + """
FROM ts GROUP BY league_id, conference
UNION ALL
SELECT 'division', league_id, conference, division, """ + _R2.format(c="wins") + ", NULL, " + _R2.format(
    c="win_pct") + """, NULL, NULL
FROM ts GROUP BY league_id, conference, division"""

TEAM_STANDINGS_RANKED_SQL = "WITH " + FEED_STANDINGS_CTE_SQL + """,
ts AS (SELECT league_id, team_id, display_name, win_pct, points_for - points_against AS point_diff
       FROM teams JOIN standings USING (league_id, team_id))
SELECT *, CAST(row_number() OVER (PARTITION BY league_id ORDER BY win_pct DESC NULLS LAST, team_id) AS INTEGER)
            AS win_rank,
       CAST(row_number() OVER (PARTITION BY league_id ORDER BY point_diff DESC NULLS LAST, team_id) AS INTEGER)
            AS diff_rank,
       row_number() OVER (PARTITION BY league_id ORDER BY win_pct DESC NULLS LAST, team_id) <= 10 AS in_top10
FROM ts"""

ROSTER_SUMMARY_SQL = "WITH " + FEED_ROSTERS_CTE_SQL + """
SELECT 'team' AS part, team_id, count(player_id) AS roster_size,
       round_even(avg(age) * 10.0, 0) / 10.0 AS avg_age, round_even(avg(experience) * 10.0, 0) / 10.0 AS avg_experience,
       CAST(NULL AS VARCHAR) AS position, CAST(NULL AS BIGINT) AS count
FROM rosters GROUP BY team_id
UNION ALL
SELECT 'position', NULL, NULL, NULL, NULL, position, count(*) FROM rosters WHERE position IS NOT NULL GROUP BY position"""

EXPERIENCE_VS_WINS_SQL = "WITH " + ENRICHED_CTE_SQL + """,
pt AS (SELECT team_id, any_value(win_pct) AS win_pct, round_even(avg(age) * 100.0, 0) / 100.0 AS avg_age,
              round_even(avg(experience) * 100.0, 0) / 100.0 AS avg_exp
       FROM enriched WHERE win_pct IS NOT NULL GROUP BY team_id)
""" + corr_long_sql(["win_pct", "avg_age", "avg_exp"], "pt")
