"""What landed payloads tell over time: each team's win rate from one response to
the next, and rosters that have to be requested again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.feeds import (
    FEED_ROSTERS_CTE_SQL, FEED_STATUS_CTE_SQL, _stat_sql, current_payloads, feed_table, feed_teams, stat_value,
)
from touchline.sources.feeds import classify, parse_body, request_key
from touchline.sources.tables import read_table


def standings_entries(accepted: DataFrame, keep: list[str]) -> DataFrame:
    """One row per payload and team, with wins, losses and win rate; the last entry of a team counts."""
    def inner(lists, part):
        return F.flatten(F.transform(F.coalesce(lists, F.array()), lambda x: F.coalesce(part(x), F.array())))

    def entries(conference):
        return inner(conference["children"], lambda division: division["standings"]["entries"])

    rows = parse_body(accepted, "standings").select(
        *keep, F.posexplode(inner(F.col("doc.children"), entries)).alias("at", "e"))
    last = rows.groupBy(*keep, F.col("e.team.id").alias("team_id")).agg(F.max_by("e.stats", "at").alias("stats"))
    stats = {"wins": "wins", "losses": "losses", "win_pct": "winPercent"}
    return last.select(*keep, "team_id", *[
        F.coalesce(stat_value(F.col("stats"), name), F.lit(0.0)).alias(c) for c, name in stats.items()])


def team_history(payloads: DataFrame) -> DataFrame:
    """Every accepted standings response's view of every team, beside the one before.

    Replaced responses stay as history.  The place of a response among those of its request, and the
    response before it that lists the team, follow from fetch time and id, never from the order of rows.
    """
    judged = classify(payloads).where("accepted")
    in_order = Window.partitionBy(*request_key()).orderBy("fetched_at", "payload_id")
    newest_first = Window.partitionBy(*request_key()).orderBy(F.desc("fetched_at"), F.desc("payload_id"))
    places = judged.select("payload_id", *request_key(), "fetched_at").select(
        "*", F.row_number().over(in_order).alias("fetch_no"), (F.row_number().over(newest_first) == 1).alias("is_current"))
    seen = standings_entries(judged, ["payload_id"]).join(places, "payload_id")
    before = F.lag("win_pct").over(Window.partitionBy(*request_key(), "team_id").orderBy("fetch_no"))
    return seen.withColumn("previous_win_pct", before).select(
        "payload_id", "team_id", "league_id", "fetched_at", "fetch_no", "wins", "losses", "win_pct", "previous_win_pct",
        (F.col("win_pct") - F.col("previous_win_pct")).alias("change"), "is_current")


def feed_team_history(spark: SparkSession, base: str) -> DataFrame:
    """Win rate per team over successive standings responses of a season."""
    return team_history(read_table(spark, base, "standings_payloads"))


def feed_roster_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Teams whose roster is missing, failed, empty or out of date after a feed run.

    Covers every listed team and every team that a roster was asked for.
    """
    key = ["league_id", "team_id"]
    named = F.col("team_id").isNotNull()
    asked = feed_table(spark, base, "payload_status").where("endpoint = 'roster'").select(
        "league_id", F.col("request_team_id").alias("team_id"), "payload_id", "fetched_at", "status").where(named)
    rejected = F.col("status") == "rejected"
    tries = asked.groupBy(*key).agg(
        F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").alias("last_attempt_at"),
        F.bool_and(rejected).alias("all_failed"),
        F.max_by(rejected, F.struct("fetched_at", "payload_id")).alias("last_failed"))
    people = F.aggregate(F.coalesce("doc.athletes", F.array()), F.lit(0), lambda n, g: n + F.greatest(
        F.lit(0), F.coalesce(F.size(g["items"]), F.lit(0))))
    filled = parse_body(current_payloads(spark, base), "roster").where(people > 0).select(
        "league_id", F.col("request_team_id").alias("team_id"), F.lit(True).alias("filled"))
    listed = feed_teams(spark, base).where(named).groupBy(*key).agg(
        F.first("abbreviation", ignorenulls=True).alias("abbreviation"), F.lit(True).alias("is_listed"))
    status = (F.when(F.col("attempts").isNull(), "missing").when(F.col("all_failed"), "failed")
              .when(F.col("filled"), "ok").otherwise("empty"))
    return (listed.join(tries, key, "full").join(filled, key, "left").withColumn("roster_status", status).select(
        *key, "abbreviation", F.coalesce("is_listed", F.lit(False)).alias("is_listed"), "roster_status",
        F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"), "last_attempt_at",
        (F.col("roster_status").isin("ok", "empty") & F.coalesce("last_failed", F.lit(False))).alias("is_outdated")))


# ------------------------------------------------------- reference SQL (DuckDB)

FEED_TEAM_HISTORY_SQL = "WITH " + FEED_STATUS_CTE_SQL.replace("FROM feed_payloads", "FROM standings_payloads") + """,
acc AS (SELECT *, row_number() OVER (PARTITION BY endpoint, league_id, request_team_id
                                     ORDER BY fetched_at, payload_id) AS fetch_no FROM st WHERE status <> 'rejected'),
lists AS (SELECT *, json_extract(body, '$.children[*].children[*].standings.entries[*]') AS es
          FROM acc WHERE endpoint = 'standings'),
en AS (SELECT * EXCLUDE (es, body), unnest(es) AS e, generate_subscripts(es, 1) AS nth FROM lists),
one AS (SELECT *, e->>'$.team.id' AS team_id FROM en
        QUALIFY row_number() OVER (PARTITION BY payload_id, e->>'$.team.id' ORDER BY nth DESC) = 1),
won AS (SELECT *, """ + ", ".join(f"coalesce(CAST({_stat_sql(src)} AS DOUBLE), 0.0) AS {c}" for c, src in (
    ("wins", "wins"), ("losses", "losses"), ("win_pct", "winPercent"))) + """ FROM one),
prev AS (SELECT *, lag(win_pct) OVER (PARTITION BY endpoint, league_id, request_team_id, team_id
                                      ORDER BY fetch_no) AS previous_win_pct FROM won)
SELECT payload_id, team_id, league_id, fetched_at, CAST(fetch_no AS INTEGER) AS fetch_no, wins, losses, win_pct,
       previous_win_pct, win_pct - previous_win_pct AS change, status = 'current' AS is_current FROM prev"""

FEED_ROSTER_GAPS_SQL = "WITH " + FEED_ROSTERS_CTE_SQL + """,
asked AS (SELECT *, request_team_id AS team_id FROM st WHERE endpoint = 'roster' AND request_team_id IS NOT NULL),
people AS (SELECT payload_id, unnest(CAST(body->'athletes' AS JSON[])) AS g FROM cur WHERE endpoint = 'roster'),
filled AS (SELECT payload_id FROM people GROUP BY 1 HAVING sum(coalesce(json_array_length(g->'items'), 0)) > 0),
tries AS (SELECT league_id, team_id, count(*) AS attempts, max(fetched_at) AS last_attempt_at,
                 bool_and(status = 'rejected') AS failed, bool_or(payload_id IN (FROM filled)) AS ok,
                 arg_max(status = 'rejected', (fetched_at, payload_id)) AS last_failed FROM asked GROUP BY 1, 2),
listed AS (SELECT league_id, team_id, any_value(abbreviation) AS abbreviation FROM teams
           WHERE team_id IS NOT NULL GROUP BY 1, 2),
every AS (SELECT league_id, team_id, abbreviation, l.team_id IS NOT NULL AS is_listed,
                 CASE WHEN attempts IS NULL THEN 'missing' WHEN failed THEN 'failed' WHEN ok THEN 'ok' ELSE 'empty' END
                   AS roster_status, coalesce(attempts, 0) AS attempts, last_attempt_at, last_failed
          FROM listed l FULL JOIN tries t USING (league_id, team_id))
SELECT * EXCLUDE (last_failed), roster_status IN ('ok', 'empty') AND coalesce(last_failed, false) AS is_outdated
FROM every"""
