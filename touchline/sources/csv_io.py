"""Headered CSV import and export.

Exports from spreadsheets carry names with spaces and dots ("Cost Per 30s
Ad", "Average U.S. Viewers"); they are read under a declared schema, never
inferred, and referenced with quoted names.  CSV cannot hold nested values,
so the sink writes struct, array and map columns as JSON text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.columns import quoted

NESTED = (T.StructType, T.ArrayType, T.MapType)
# Values are kept exactly as given: padding and microseconds survive a round trip.
KEEP_TEXT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Read headered CSV files under ``schema`` (quoted fields, doubled-quote escapes).

    Quoted text may hold line breaks, so a file is not split between tasks;
    very large exports should come as several files.  An empty field is NULL,
    a quoted empty one is empty text.
    """
    nothing = uuid.uuid4().hex  # what the reader itself puts where a field is empty; no text can equal it
    return (spark.read.schema(schema).options(**KEEP_TEXT).option("multiLine", True).option("mode", mode)
            .option("nullValue", nothing).option("emptyValue", "").csv(path))


def flat_for_csv(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text; flat columns pass through."""
    cols = [F.to_json(quoted(f.name)).alias(f.name) if isinstance(f.dataType, NESTED) else quoted(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV without row numbers into a new folder."""
    flat_for_csv(df).write.mode("errorifexists").options(**KEEP_TEXT).csv(path)
