"""Player season totals kept current as match rows and corrections stream in.

The delivery in force of a match is the greatest one: latest ``ingested_at``,
ties broken by minutes, goals, market value and assists, as in the batch rollup.
A maximum does not care in which order rows arrive or how often, so the stream
needs no state of its own: each micro-batch is reduced to one delivery a match
and logged, and merging the log replaces corrected matches.  A new match costs
one row, however long the player's history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.aggregate import zero_sum
from touchline.plans.players import DELIVERY_TIEBREAK
from touchline.streaming.sinks import batch_writer, merge_log

MATCH = ["player_id", "match_id"]


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per player and match; a missing value loses to any other."""
    return deliveries.groupBy(*MATCH).agg(F.max("delivery").alias("delivery"))


def start_player_totals(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the upsert stream: match rows in, the latest delivery of each match out."""
    deliveries = stream.select(*MATCH, F.struct("ingested_at", *DELIVERY_TIEBREAK).alias("delivery"))
    writer = deliveries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        batch_writer(root, "match_deliveries", latest_deliveries))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def player_totals(spark: SparkSession, root: str) -> DataFrame:
    """The current totals table: one row per player over the batches so far."""
    matches = merge_log(spark, root, "match_deliveries", latest_deliveries)
    if matches is None:
        return spark.createDataFrame([], "player_id long, matches_played long, goals long, assists long, "
                                         "minutes_played long, last_ingested_at timestamp_ntz")
    return matches.select("player_id", "delivery.*").groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches_played"),
        *[zero_sum(c).alias(c) for c in ("goals", "assists", "minutes_played")],
        F.max("ingested_at").alias("last_ingested_at"))
