"""What the learned operators share: sums over a whole table, samples of labels, and splits."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import slices
from touchline.llm.words import library_tokenizer
from touchline.session import ship_library


def remainder(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(f"`{id_col}`").cast("string")) % folds


def sum_over_texts(df: DataFrame, count: Callable[[Iterable[list]], np.ndarray], size: int,
                   piece: int = 16_384) -> np.ndarray:
    """The sum of what ``count`` returns for each partition: ``size`` integers, whatever the size of ``df``.

    ``count`` gets an iterator over batches, each a list of the columns' values.
    """
    ship_library(df.sparkSession)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library_tokenizer.cache_clear()  # as in batches: other work begins
        total = count([c.to_pylist() for c in b.columns] for whole in batches for b in slices(whole, 0))
        for i in range(0, size, piece):
            part = total[i:i + piece].astype("<i8")
            if part.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i // piece], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["nth", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for b in batches:
            for nth, data in zip(*(c.to_pylist() for c in b.columns)):
                part = np.frombuffer(data, "<i8")
                found[nth] = found[nth] + part if nth in found else part
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int32()), pa.array([v.tobytes() for v in found.values()], pa.binary())],
                ["nth", "sums"])

    out = np.zeros(size, np.int64)
    schema = "nth int, sums binary"
    for nth, data in df.mapInArrow(partial, schema).repartition("nth").mapInArrow(merge, schema).collect():
        out[nth * piece:nth * piece + piece] += np.frombuffer(data, "<i8")
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, most: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``most`` documents that have a label and aren't held out.

    The sample follows a hash of the id, so it is the same in every run; being
    bounded, it is sent to the tasks that read the documents.
    """
    ids = (labels.where(~held_out & F.col(label).isNotNull()).select(F.col(f"`{id_col}`").alias("sampled"),
                                                                      F.col(label).cast("int").alias("label"))
           .orderBy(F.xxhash64("sampled"), "sampled").limit(most))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return texts.join(F.broadcast(ids), F.col("id") == F.col("sampled")).select("text", "label")


class Adam:
    """Gradient steps on a list of arrays, in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.t = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.t += 1
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9 ** self.t)) / (np.sqrt(s / (1 - 0.999 ** self.t)) + 1e-8)
