"""Applying a function to batches of texts on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.words import library_tokenizer
from touchline.session import ship_library

# Texts of this many bytes are worked on at a time, which bounds a worker's memory.
BATCH_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: int, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose values in ``column`` take about ``most`` bytes at a time."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def map_texts(df: DataFrame, fn: Callable[[pa.Array, list], dict[str, list]], schema: str,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the columns of ``schema`` that ``fn(ids, texts)`` returns for each row.

    Only the two named columns are read, so other columns and their names do
    not matter.  A null text reaches ``fn`` as an empty one.
    """
    ship_library(df.sparkSession)
    key = df.schema[id_col]
    added = T.StructType.fromDDL(schema)
    empty = "" if isinstance(df.schema[text_col].dataType, T.StringType) else b""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        library_tokenizer.cache_clear()  # a worker that tokenised before lets go of the words it remembered
        types = [to_arrow_type(f.dataType) for f in added]
        for whole in batches:
            for part in slices(whole, 1):
                texts = [empty if t is None else t for t in part.column(1).to_pylist()]
                found = fn(part.column(0), texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(found[f.name], t) for f, t in zip(added, types))],
                    names=[id_col, *added.names])

    out = T.StructType([T.StructField(id_col, key.dataType, True), *added])
    return df.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(run, out)


def keep_texts(df: DataFrame, fn: Callable[[list[str]], np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose text ``fn`` returns true for, with all their columns."""
    ship_library(df.sparkSession)
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library_tokenizer.cache_clear()
        for whole in batches:
            for part in slices(whole, at):
                yield part.filter(pa.array(fn([t or "" for t in part.column(at).to_pylist()])))

    return df.mapInArrow(run, df.schema)
