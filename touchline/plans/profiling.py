"""Profiles of raw tables: shape, missing values and numeric summaries.

Each query takes the table to profile as a parameter and reads it as stored
(all rows, repeats included, column names exactly as exported).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.columns import quoted
from touchline.operators import quality
from touchline.operators.ranking import preview_rows
from touchline.session import work_dir
from touchline.sources.csv_io import csv_scan, csv_sink
from touchline.sources.tables import SCHEMAS, read_table


def table_profile(spark: SparkSession, base: str, table: str = "player_match_stats") -> DataFrame:
    """Row count, and per column its position, name, type and non-missing count."""
    return quality.table_profile(read_table(spark, base, table, declared=False), table)


def null_profile(spark: SparkSession, base: str, table: str = "player_match_stats",
                 nonzero_only: bool = False) -> DataFrame:
    """Missing values (NULL or NaN) per column and their share of rows."""
    return quality.null_profile(read_table(spark, base, table, declared=False), nonzero_only)


def describe_numeric(spark: SparkSession, base: str, table: str = "player_match_stats") -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each numeric column."""
    return quality.describe_numeric(read_table(spark, base, table, declared=False))


def describe_numeric_approx(spark: SparkSession, base: str, table: str = "player_match_stats") -> DataFrame:
    """As ``describe_numeric`` with quartiles from a one-pass quantile sketch."""
    return quality.describe_numeric(read_table(spark, base, table, declared=False), approx=True)


def table_preview(spark: SparkSession, base: str, table: str = "team_seasons", n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table, ordered by its columns from first to last, NULL first."""
    rows = read_table(spark, base, table, declared=False)
    return preview_rows(rows, [quoted(c).asc_nulls_first() for c in rows.columns], n)


def table_csv_reload(spark: SparkSession, base: str, table: str = "feed_payloads") -> DataFrame:
    """A table exported as headered CSV and read back from those files, nothing lost or changed."""
    folder = f"{work_dir(spark)}/csv/{table}-{uuid.uuid4().hex[:12]}"
    csv_sink(read_table(spark, base, table), folder)
    return csv_scan(spark, folder, SCHEMAS[table])


# ------------------------------------------------------- reference SQL (DuckDB)

TABLE_PREVIEW_SQL = "SELECT * FROM team_seasons ORDER BY ALL NULLS FIRST LIMIT 5"
TABLE_CSV_RELOAD_SQL = "SELECT * FROM feed_payloads"


def null_profile_sql(columns: list[tuple[str, str]], table: str) -> str:
    """SQL of ``null_profile`` for a table with the given ``(name, duckdb type)`` columns."""
    parts = []
    for name, typ in columns:
        miss = f'"{name}" IS NULL' + (f' OR isnan("{name}")' if typ in ("DOUBLE", "FLOAT") else "")
        parts.append(f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {miss}) AS null_count, "
                     f"count(*) FILTER (WHERE {miss}) * 100.0 / count(*) AS null_pct FROM {table}")
    return "\nUNION ALL\n".join(parts)


# The match table's column layout, fixed by its declared schema.
def _match_columns() -> list[tuple[str, str]]:
    from touchline.sources.tables import PLAYER_MATCH_STATS
    names = {"LongType()": "BIGINT", "DoubleType()": "DOUBLE", "StringType()": "VARCHAR",
             "TimestampNTZType()": "TIMESTAMP"}
    return [(f.name, names.get(repr(f.dataType), "VARCHAR")) for f in PLAYER_MATCH_STATS.fields]


NULL_PROFILE_SQL = null_profile_sql(_match_columns(), "player_match_stats")

_SPARK_TYPE_NAMES = {"BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT 'player_match_stats' AS table_name, {i + 1} AS ordinal, '{name}' AS column_name, "
    f"'{_SPARK_TYPE_NAMES[typ]}' AS data_type, count(*) AS row_count, "
    f"count(*) FILTER (WHERE NOT ({name} IS NULL" + (f" OR isnan({name})" if typ == "DOUBLE" else "")
    + ")) AS non_null_count FROM player_match_stats"
    for i, (name, typ) in enumerate(_match_columns()))

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count({name}) AS count, avg({name}::DOUBLE) AS mean, "
    f"stddev_samp({name}::DOUBLE) AS std, min({name}::DOUBLE) AS min, "
    f"quantile_cont({name}::DOUBLE, 0.25) AS p25, quantile_cont({name}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({name}::DOUBLE, 0.75) AS p75, max({name}::DOUBLE) AS max FROM player_match_stats"
    for name, typ in _match_columns() if typ in ("BIGINT", "DOUBLE"))
