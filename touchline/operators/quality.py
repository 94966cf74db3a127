"""Profiling and data-quality operators.

Profiles are computed in one aggregation pass over the table (one row of
counters, then unpivoted to one row per column).  Exact quartiles avoid a
per-column collection of values: each column's values are collapsed to
``(value, count)`` pairs, range-partitioned and prefix-summed, so the rank of
every distinct value is known without any task holding a whole column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.columns import quoted
from touchline.operators.ranking import prefix_counts

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer, decimal and floating columns (not dates, timestamps or text)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = quoted(name)
    if isinstance(df.schema[name].dataType, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _long_rows(df: DataFrame, cells: list[Column]) -> DataFrame:
    """Turn one row of per-column structs into one row per column."""
    return df.select(F.inline(F.array(*cells)))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and, per column, ordinal, name, declared type and non-missing count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(~missing(df, f.name)).alias(f"_nn{i}") for i, f in enumerate(df.schema.fields)])
    cells = [F.struct(F.lit(table_name).alias("table_name"), F.lit(i + 1).alias("ordinal"),
                      F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.col("_rows").alias("row_count"), F.col(f"_nn{i}").alias("non_null_count"))
             for i, f in enumerate(df.schema.fields)]
    return _long_rows(counts, cells)


def null_profile(df: DataFrame, nonzero_only: bool = False) -> DataFrame:
    """Missing values (NULL or NaN) per column, with their share of rows in percent."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(missing(df, f.name)).alias(f"_m{i}") for i, f in enumerate(fields)])
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("null_count"),
                      (F.try_divide(F.col(f"_m{i}").cast("double"), F.col("_rows").cast("double"))
                       * F.lit(100.0)).alias("null_pct"))
             for i, f in enumerate(fields)]
    out = _long_rows(counts, cells)
    return out.where(F.col("null_count") > 0) if nonzero_only else out


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every non-missing numeric cell."""
    cells = [F.struct(F.lit(c).alias("column_name"),
                      F.when(~missing(df, c), quoted(c).cast("double")).alias("value")) for c in cols]
    return df.select(F.inline(F.array(*cells))).where(F.col("value").isNotNull())


def group_quantiles(df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """Exact quantiles per group, linearly interpolated at position ``q·(n − 1)`` of the sorted values.

    Groups and values must not be NULL.  One row per group with one
    ``q<index>`` column per requested quantile.
    """
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = prefix_counts(counts, groups, value, "cnt")

    def covers(rank: Column) -> Column:
        # A distinct value occupies the 0-based ranks [less, less + cnt - 1].
        return (F.col("less") <= rank) & (rank < F.col("less") + F.col("cnt"))

    picks = []
    for j, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        picks += [F.max(F.when(covers(lo), F.col(value))).alias(f"_lo{j}"),
                  F.max(F.when(covers(hi), F.col(value))).alias(f"_hi{j}"),
                  F.max(pos - lo).alias(f"_frac{j}")]
    return ranked.groupBy(*groups).agg(*picks).select(*groups, *[
        (F.col(f"_lo{j}") + F.col(f"_frac{j}") * (F.col(f"_hi{j}") - F.col(f"_lo{j}"))).alias(f"q{j}")
        for j in range(len(qs))])


def exact_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """Exact quantiles of numeric columns: one row per ``column_name`` that has values."""
    return group_quantiles(long_values(df, cols), ["column_name"], "value", qs)


def describe_numeric(df: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of every numeric column.

    One aggregate over the table as it is gives all but the exact quartiles;
    only for those are its cells turned into rows.  A column with no values
    still gets its row (count 0, NULL elsewhere).  ``approx`` takes quartiles
    from Spark's mergeable quantile sketch (rank error at most ``1/accuracy``
    of the count) in the same aggregate.
    """
    cols = numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, count long, mean double, std double, "
                                                   "min double, p25 double, p50 double, p75 double, max double")
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(~missing(df, c), quoted(c).cast("double"))
        quart = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy) if approx else F.lit(None).cast("array<double>")
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"),
                             F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
                             quart.alias("q")).alias(f"c{i}"))
    out = _long_rows(df.agg(*aggs), [F.col(f"c{i}") for i in range(len(cols))])
    if approx:
        out = out.withColumns({f"q{j}": F.get("q", F.lit(j)) for j in range(3)})
    else:
        out = out.join(exact_quantiles(df, cols, [0.25, 0.5, 0.75]), "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", F.col("q0").alias("p25"),
                      F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max")


def key_audit(df: DataFrame, table_name: str, text_limits: Mapping[str, int] | None = None) -> DataFrame:
    """Constraint checks of a table as stored.

    ``duplicate_key``: first-column values occurring more than once; ``null``:
    NULLs per column; ``too_long``: values longer than the declared limit.
    Every check appears, with 0 when clean.
    """
    key = df.columns[0]
    limits = dict(text_limits or {})
    dup = df.groupBy(quoted(key)).count().where(F.col("count") > 1).agg(F.count(F.lit(1))).scalar()
    counters = df.agg(*[F.count_if(quoted(c).isNull()).alias(f"_null{i}") for i, c in enumerate(df.columns)],
                      *[F.count_if(F.length(quoted(c)) > F.lit(n)).alias(f"_long{i}")
                        for i, (c, n) in enumerate(limits.items())])
    cells = [F.struct(F.lit(table_name).alias("table_name"), F.lit("duplicate_key").alias("check"),
                      F.lit(key).alias("column_name"), dup.alias("violations"))]
    cells += [F.struct(F.lit(table_name).alias("table_name"), F.lit("null").alias("check"),
                       F.lit(c).alias("column_name"), F.col(f"_null{i}").alias("violations"))
              for i, c in enumerate(df.columns)]
    cells += [F.struct(F.lit(table_name).alias("table_name"), F.lit("too_long").alias("check"),
                       F.lit(c).alias("column_name"), F.col(f"_long{i}").alias("violations"))
              for i, c in enumerate(limits)]
    return _long_rows(counters, cells)


def orphan_rows(child: DataFrame, child_name: str, id_col: str, key_col: str, parent: DataFrame,
                parent_key: str) -> DataFrame:
    """Child rows whose key matches no parent row (a NULL key matches nothing)."""
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    found = child.join(parents, child[key_col] == parents["_pk"], "left_anti")
    return found.select(F.lit(child_name).alias("child_table"), F.col(id_col).cast("long").alias("child_id"),
                        F.lit(key_col).alias("key_column"), F.col(key_col).cast("long").alias("key_value"))
