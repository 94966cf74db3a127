"""Ranking operators: within-group percentiles, best row per group, top-n.

``within_group_percentiles`` is the expensive one.  A plain window partitioned
by the group would put every member of a large group (a whole playing
position, say) into one task and sort it once per metric.  Instead the metrics
are unpivoted, collapsed to one row per distinct ``(group, metric, value)``
with its multiplicity, range-partitioned across the cluster and prefix-summed
partition by partition; a tiny per-partition total table then supplies each
partition's offset.  Every step is a normal shuffle whose size is bounded by
the number of distinct values, and a heavily repeated value (0 goals, say)
collapses to a single row before anything is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.session import ship_library
from touchline.sources.store import materialize


def _shuffle_partitions(df: DataFrame) -> int:
    try:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    except Exception:
        return 200


def prefix_counts(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                  count_col: str = "cnt", partitions: int | None = None) -> DataFrame:
    """Add ``less`` (Σ count of smaller values in the group) and ``n`` (group total).

    ``counts`` must hold one row per ``(group..., value)``.  Works for groups of
    any size: rows are range-partitioned on ``(group..., value)`` so a large
    group spans many tasks, and each task only needs the totals of the tasks
    before it.
    """
    group_cols = list(group_cols)
    ship_library(counts.sparkSession)
    parts = partitions or _shuffle_partitions(counts)
    ranged = (counts.repartitionByRange(parts, *group_cols, value_col)
              .sortWithinPartitions(*group_cols, value_col)
              .withColumn("_pid", F.spark_partition_id()))

    out_schema = T.StructType(ranged.schema.fields + [T.StructField("_local_less", T.LongType(), False)])
    keys = group_cols

    def local_prefix(batches):
        # Rows arrive sorted by (group..., value); a group may continue from
        # the previous Arrow batch, so its running total is carried over.
        last_key, carry = None, 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(_local_less=pd.Series(dtype="int64"))
                continue
            key_frame = pdf[keys]
            run = key_frame.ne(key_frame.shift()).any(axis=1).cumsum().to_numpy()
            cnt = pdf[count_col].astype("int64")
            less = (cnt.groupby(run).cumsum() - cnt).to_numpy()
            if last_key is not None and tuple(key_frame.iloc[0]) == last_key:
                less[run == run[0]] += carry
            last_key = tuple(key_frame.iloc[-1])
            carry = int(less[-1] + cnt.iloc[-1])
            yield pdf.assign(_local_less=less.astype(np.int64))

    # Materialised so that the offsets and the rows they are joined back to
    # come from one and the same range partitioning.
    local = materialize(ranged.mapInPandas(local_prefix, out_schema))

    # One row per (partition, group) that the partition touches: at most
    # partitions + groups rows, so this side is always small.
    w_before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*group_cols)
    offsets = (local.groupBy("_pid", *group_cols).agg(F.sum(count_col).alias("_part_total"))
               .withColumn("_offset", F.coalesce(F.sum("_part_total").over(w_before), F.lit(0)))
               .withColumn("n", F.sum("_part_total").over(w_all))
               .drop("_part_total"))
    joined = local.join(offsets, on=["_pid", *group_cols], how="inner")
    return (joined.withColumn("less", (F.col("_local_less") + F.col("_offset")).cast("long"))
            .drop("_pid", "_local_less", "_offset"))


def within_group_percentiles(df: DataFrame, id_col: str, group_col: str, metrics: Sequence[str],
                             suffix: str = "_pct", digits: int | None = 9) -> DataFrame:
    """Percentile of each metric among rows of the same group.

    Ties share their average rank; the rank is divided by the group's non-NULL
    count and multiplied by 100.  A NULL metric or NULL group gives NULL, so
    ``[1, 2, 2, 5, NULL, 9]`` becomes ``[20, 50, 50, 80, NULL, 100]``.
    ``id_col`` must identify rows of ``df``.  Returns ``df`` with one
    ``<metric><suffix>`` column per metric.

    Values are compared after rounding to ``digits`` decimals, so means and
    sums that differ only by floating-point summation order count as ties.
    """
    metrics = list(metrics)

    def key(m: str) -> Column:
        v = F.col(m).cast("double")
        return (v if digits is None else F.round(v, digits)).alias(m)

    long = (df.select(id_col, group_col, *[key(m) for m in metrics])
            .unpivot([id_col, group_col], metrics, "metric", "value")
            .where(F.col("value").isNotNull() & F.col(group_col).isNotNull()))
    counts = long.groupBy(group_col, "metric", "value").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = prefix_counts(counts, [group_col, "metric"], "value", "cnt")
    pct = (long.join(ranked, on=[group_col, "metric", "value"], how="inner")
           .select(id_col, "metric",
                   ((F.col("less") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)) / F.col("n") * F.lit(100.0))
                   .alias("pct")))
    wide = pct.groupBy(id_col).pivot("metric", metrics).agg(F.first("pct"))
    wide = wide.select(id_col, *[F.col(m).alias(m + suffix) for m in metrics])
    return df.join(wide, on=id_col, how="left")


def _order(spec: Sequence[tuple[str | Column, bool]]) -> list[Column]:
    """``(column, descending)`` pairs → sort expressions with NULLs last."""
    out = []
    for c, desc in spec:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last() if desc else col.asc_nulls_last())
    return out


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[tuple[str | Column, bool]],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n.

    ``order`` should end with a unique key so the result is deterministic.
    Spark plans ``row_number() <= n`` with a partial group limit before the
    shuffle, so even a group holding most of the table ships only ``n`` rows
    per input partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_order(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def best_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[tuple[str | Column, bool]]) -> DataFrame:
    """The whole row that comes first in each group under ``order``."""
    return top_n_per_group(df, group_cols, order, 1, "_best").drop("_best")


def top_k(df: DataFrame, order: Sequence[tuple[str | Column, bool]], k: int, rank_col: str | None = "rank") -> DataFrame:
    """Global top ``k`` (a ``TakeOrderedAndProject``), optionally numbered."""
    out = df.orderBy(*_order(order)).limit(k)
    if rank_col:
        # The limited result holds at most k rows, so a single-partition window is bounded.
        out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*_order(order))))
    return out


def rank_dimension(df: DataFrame, order: Sequence[tuple[str | Column, bool]], rank_col: str = "rank",
                   partition_cols: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..n under ``order``, within ``partition_cols`` if given.

    Meant for results already aggregated to a dimension (one row per team,
    position, network or department); without ``partition_cols`` the window is
    a single task, which is only appropriate at that size.
    """
    w = Window.partitionBy(*partition_cols) if partition_cols else Window.partitionBy()
    return df.withColumn(rank_col, F.row_number().over(w.orderBy(*_order(order))).cast("int"))


def preview_rows(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows under an explicit order (a DataFrame has no row order of its own)."""
    return df.orderBy(*order).limit(n)
