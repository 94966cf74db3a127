"""Aggregation operators.

All of these compile to one ``groupBy().agg()`` (hash aggregation with a
partial, map-side step), so a key that holds a large share of the rows is
combined before the shuffle rather than after it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows counted once."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row that sorts first under ``order`` (latest delivery wins).

    ``row_number() = 1`` is planned with a partial group limit, so repeated
    deliveries of one key are thinned out before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def first_non_null(c: str, order: Column) -> Column:
    """First non-NULL value of ``c`` under ``order`` (``order`` must be non-NULL)."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))


def zero_sum(c: str | Column) -> Column:
    """Sum that skips NULLs and gives 0 when every value is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0))


def spec_rollup(df: DataFrame, keys: Sequence[str], *, order: Column | None = None,
                firsts: Sequence[str] = (), sums: Sequence[str] = (), means: Sequence[str] = (),
                extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One ``groupBy(keys).agg`` driven by lists of column names.

    ``firsts`` take the first non-NULL value under ``order``; ``sums`` skip
    NULLs and are 0 when all are NULL; ``means`` skip NULLs.
    """
    aggs: list[Column] = []
    for c in firsts:
        aggs.append(first_non_null(c, order).alias(c))
    for c in sums:
        aggs.append(F.coalesce(F.sum(c), F.lit(0)).alias(c))
    for c in means:
        aggs.append(F.avg(c).alias(c))
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return df.groupBy(*keys).agg(*aggs)


def table_scalar(df: DataFrame, agg: Column) -> Column:
    """A table-wide aggregate as a scalar subquery usable in any expression.

    Spark evaluates the subquery once and inlines its single value, so rows are
    neither joined nor shuffled to combine with it.
    """
    return df.agg(agg).scalar()
