"""Token ids as flat binary files for training loaders, and reading them back.

A folder holds, for each part in ascending document order:

- ``part-N.ids``      token ids, unsigned 16-bit integers, or 32-bit where the vocabulary needs them;
- ``part-N.offsets``  unsigned 64-bit: tokens of the whole folder before each document, and the end;
- ``part-N.docs``     signed 64-bit document ids (the smallest integer stands for a null id).

All are little-endian and have no header, so a loader maps them into memory.
The folder must be one that every executor mounts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import slices
from touchline.llm.words import library_tokenizer
from touchline.session import ship_library
from touchline.sources.store import materialize

NULL_ID = -(1 << 63)


def mounted(folder: str) -> str:
    """The plain path of a folder given as a path or ``file:`` address."""
    where = urlparse(folder)
    if where.scheme not in ("", "file"):
        raise ValueError(f"token files are mapped into memory and need a mounted folder, not {folder}")
    return unquote(where.path)


def _replace(path: str, data: bytes) -> None:
    """Write ``path`` whole or not at all; a repeated attempt writes the same bytes."""
    own = f"{path}.{uuid.uuid4().hex}"
    with open(own, "wb") as f:
        f.write(data)
    os.replace(own, path)


def write(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1,
          id_col: str = "doc_id", text_col: str = "text") -> int:
    """Encode every whole text, append ``end_id``, and write the folder; returns the number of parts.

    Documents are written in ascending id order, null ids first and repeated
    ids by text.  A null text counts as empty.  An empty table has no parts.
    """
    spark = docs.sparkSession
    ship_library(spark)
    path = mounted(folder)

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = library_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        width = "<u2" if max(tokenizer.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        os.makedirs(path, exist_ok=True)
        own = f"{path}/part-{part}.{uuid.uuid4().hex}"
        keys, counts = [], []
        with open(own, "wb") as f:
            for whole in batches:
                for b in slices(whole, 1):
                    keys += [NULL_ID if k is None else k for k in b.column(0).to_pylist()]
                    for found in tokenizer.encode([t or "" for t in b.column(1).to_pylist()]):
                        row = np.append(np.frombuffer(found, "<u4"), end_id).astype(width)
                        counts.append(len(row))
                        f.write(row.tobytes())
        if not keys:
            os.remove(own)
            return
        os.replace(own, f"{path}/part-{part}.ids")
        _replace(f"{path}/part-{part}.docs", np.array(keys, "<i8").tobytes())
        _replace(f"{path}/part-{part}.counts", np.array(counts, "<u8").tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([sum(counts)], pa.int64())], names=["part", "tokens"])

    ordered = (docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    parts = materialize(ordered.mapInArrow(ids, "part int, tokens long"), "token-parts")
    totals = sorted(parts.collect())  # one row per file
    bases = np.cumsum([0, *(t for _, t in totals)])
    if not totals:
        return 0

    def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for nth, part, base in zip(*(c.to_pylist() for c in b.columns)):
                counts = np.fromfile(f"{path}/part-{part}.counts", "<u8")
                _replace(f"{path}/part-{part}.offsets",
                         (np.cumsum(np.append(0, counts)) + base).astype("<u8").tobytes())
            yield b.select([0])

    rows = [(i, p, int(b)) for i, ((p, _), b) in enumerate(zip(totals, bases))]
    todo = spark.createDataFrame(rows, "nth int, part int, base long").repartition(len(rows), "part")
    return todo.mapInArrow(offsets, "nth int").count()


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder that ``write`` made: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the tokens of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    path = mounted(folder)
    names = sorted(n.removesuffix(".offsets") for n in os.listdir(path) if n.endswith(".offsets")) \
        if os.path.isdir(path) else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name in b.column(0).to_pylist():
                keys = np.memmap(f"{path}/{name}.docs", "<i8", "r")
                starts = np.memmap(f"{path}/{name}.offsets", "<u8", "r").astype(np.int64)
                size = os.path.getsize(f"{path}/{name}.ids") // int(starts[-1] - starts[0])
                ids = np.memmap(f"{path}/{name}.ids", f"<u{size}", "r")
                for i in range(0, len(keys), 1000):
                    at = starts[i:i + 1001]
                    local = at - starts[0]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([None if k == NULL_ID else k for k in keys[i:i + 1000].tolist()], pa.int64()),
                        pa.array(at[:-1]), pa.array(np.diff(at)),
                        pa.array([ids[a:z].astype("<u4").tobytes() for a, z in zip(local, local[1:])], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])

    files = spark.createDataFrame([(n,) for n in names], "name string").repartition(max(1, len(names)), "name")
    return files.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
