"""Running concession totals per gate and sale date from point-of-sale batches.

Repeated batches (same ``concessions_id``) count once, however late a copy or a
first delivery is loaded: the dedup state keeps every id, a few bytes each, so
no revenue is dropped for being out of order.  The totals per (gate, sale date) are a
streaming aggregation without eviction: a batch loaded long after its sale
still updates its day.  Each micro-batch emits the updated groups; the sink
keeps the latest value per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.streaming.sinks import batch_writer, fold_latest, merge_log

MONEY = "decimal(38,2)"


def start_concession_totals(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    once = stream.dropDuplicates(["concessions_id"])
    totals = once.groupBy("gate_id", F.to_date("sold_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("batches"), F.sum("units_sold").cast("long").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"))
    return (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(batch_writer(root, "concession_totals")).start())


def concession_totals(spark: SparkSession, root: str, gates: DataFrame) -> DataFrame:
    """Current totals per gate and sale date, named from the gate dimension (NULL when unknown)."""
    latest = merge_log(spark, root, "concession_totals", lambda log: fold_latest(log, ["gate_id", "sale_date"]))
    names = gates.select("gate_id", "gate_name").dropDuplicates(["gate_id"])
    return latest.join(names, "gate_id", "left").select("gate_id", "sale_date", "gate_name", "batches", "units",
                                                         "revenue")
