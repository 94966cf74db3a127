"""Exactly-once table sinks for micro-batch streams.

Each micro-batch is written to a log exactly once: a batch that Spark replays
after a restart finds its committed folder and writes nothing.  ``merge_log``
folds the log into a current table.  A merge reads the table before it and the
batches since, never the whole log again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.store import list_dirs, path_exists, publish, read_published


def batch_writer(root: str, name: str, reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """A ``foreachBatch`` function appending each batch, reduced, once to table ``name``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(reduce(batch).withColumn("_batch", F.lit(batch_id).cast("long")), root, name, f"{batch_id:012d}")

    return write


def committed_batches(spark: SparkSession, root: str, name: str, after: int = -1) -> dict[int, str]:
    """Folders of the complete batches numbered above ``after``."""
    found = {}
    for version in list_dirs(spark, f"{root}/{name}"):
        number = int(version.rsplit("=", 1)[1])
        if number > after:
            attempts = (a for a in list_dirs(spark, version) if path_exists(spark, f"{a}/_SUCCESS"))
            if done := next(attempts, None):
                found[number] = done
    return found


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All rows logged so far; None before the first batch."""
    paths = committed_batches(spark, root, name)
    return spark.read.parquet(*paths.values()) if paths else None


def merge_log(spark: SparkSession, root: str, name: str, fold: Callable[[DataFrame], DataFrame],
              upto: int | None = None) -> DataFrame | None:
    """The log ``name`` folded into one table, up to batch ``upto`` or the last; None before the first batch.

    ``fold`` must give the same rows whether it sees all batches at once or its
    own result with later ones.
    """
    table = f"{name}_merged"
    last = max((int(v.rsplit("=", 1)[1]) for v in list_dirs(spark, f"{root}/{table}")), default=-1)
    merged = committed_batches(spark, root, table, last - 1)
    if last >= 0 and not merged:  # the newest merge was cut off
        merged = committed_batches(spark, root, table)
    done = max(merged, default=-1)
    new = {n: path for n, path in committed_batches(spark, root, name, done).items() if upto is None or n <= upto}
    if not new:
        return spark.read.parquet(merged[done]) if merged else None
    rows = spark.read.parquet(*new.values())
    if merged:
        before = spark.read.parquet(merged[done])
        rows = before.unionByName(rows.select(before.columns))
    version = f"{max(new):012d}"
    publish(fold(rows), root, table, version)
    return read_published(spark, root, table, version)


def fold_latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch (one partial aggregation)."""
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in log.columns if c not in keys]), "_batch").alias("_v"))
    return latest.select(*keys, "_v.*")
