"""Feed payloads ingested continuously as they land.

Every payload is classified on arrival by the rules of the batch ingest.
Rejected ones go to the quarantine log at once; accepted ones are flattened
under their payload id.  Which payload of a request (endpoint, league, team) is
current follows from the log of all arrivals: the greatest (fetched_at,
payload_id).  One that has been replaced never comes back, so its flattened
rows are left out of the current tables for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.plans.feeds import FEED_STANDINGS_CTE_SQL, STATUS_COLUMNS, flatten_rosters, flatten_standings, flatten_teams
from touchline.sources.feeds import classify, latest_status, request_key
from touchline.sources.store import publish, written
from touchline.streaming.sinks import committed_batches, merge_log, read_log

FLATTENED = {"teams": flatten_teams, "standings": flatten_standings, "rosters": flatten_rosters}


def _handle_arrivals(root: str):
    """Per batch: quarantine rejects, flatten accepted payloads, and log all arrivals last of all."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        arrival = ["payload_id", *request_key(), "fetched_at"]
        with written(classify(batch), "arrivals") as judged:  # read and checked once for all tables
            publish(judged.where("not accepted").select(*arrival, "body", "reason"), root, "quarantine", version)
            for name, flatten in FLATTENED.items():
                rows = flatten(judged.where("accepted").withColumn("asked_league_id", F.col("league_id"))
                               .withColumn("asked_team_id", F.col("request_team_id")),
                               keep=["payload_id", "asked_league_id", "asked_team_id"])
                publish(rows, root, f"flat_{name}", version)
            publish(judged.select(*arrival, "accepted", "reason"), root, "arrivals", version)

    return handle


def start_feed_stream(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start the feed stream: payloads in; quarantine, flattened rows and arrivals out."""
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(_handle_arrivals(root)).start())


def feed_status(spark: SparkSession, root: str) -> DataFrame:
    """Status of every payload seen so far: current, superseded, or rejected with its reason."""
    return latest_status(read_log(spark, root, "arrivals")).select(*STATUS_COLUMNS)


def publish_current_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Current teams, standings and rosters after the batches so far, with the league and team asked for.

    All rows of a payload come and go together, so nothing of a replaced one
    stays.  A table is written again only after new batches; readers of the one
    before are not disturbed.
    """
    last = max(committed_batches(spark, root, "arrivals"))
    current = feed_status(spark, root).where("status = 'current'").select("payload_id")
    return {name: merge_log(spark, root, f"flat_{name}", lambda rows: rows.join(current, "payload_id", "left_semi"), last)
            for name in FLATTENED}


def team_board(teams: DataFrame, standings: DataFrame, rosters: DataFrame) -> DataFrame:
    """One row per listed team with its standing and the size of its roster."""
    key = ["league_id", "team_id"]
    sizes = rosters.groupBy(F.col("asked_league_id").alias("league_id"), F.col("asked_team_id").alias("team_id")).agg(
        F.count(F.lit(1)).alias("roster_size"))
    return (teams.select(*key, "display_name", "abbreviation")
            .join(standings.select(*key, "conference", "division", "wins", "losses", "win_pct"), key, "left")
            .join(sizes, key, "left").na.fill(0, ["roster_size"]))


TEAM_BOARD_SQL = "WITH " + FEED_STANDINGS_CTE_SQL + """,
gr AS (SELECT league_id, request_team_id AS team_id, unnest(CAST(body->'athletes' AS JSON[])) AS g
       FROM cur WHERE endpoint = 'roster'),
sizes AS (SELECT league_id, team_id, CAST(sum(coalesce(json_array_length(g->'items'), 0)) AS BIGINT) AS n
          FROM gr GROUP BY league_id, team_id)
SELECT league_id, team_id, display_name, abbreviation, conference, division, wins, losses, win_pct,
       coalesce(n, 0) AS roster_size
FROM teams LEFT JOIN standings USING (league_id, team_id) LEFT JOIN sizes USING (league_id, team_id)"""
