"""Exact top-k search by inner product over buckets of vectors of similar length.

Vectors are sorted by length and cut into buckets.  A query's k-th best score
so far says what cosine a vector of a bucket must reach at least, given the
bucket's greatest length.  Above one, the whole bucket is out.  Otherwise the
bucket is pruned by length (only vectors long enough) or by coordinate (only
vectors whose value in one coordinate still allows that cosine), whichever
leaves fewer, and the inner products of the rest are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import ship_library
from touchline.sources.store import materialize

BLOCK = "dims int, ids binary, vectors binary, longest double"


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """``id`` and ``vector`` (array of long) as matrices of up to ``rows`` vectors, longest first.

    ``longest`` is the greatest length in a matrix.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def out(dims: int) -> pa.RecordBatch:
            ids, values = held.pop(dims)
            return pa.RecordBatch.from_arrays(
                [pa.array([dims], pa.int32()), pa.array([np.array(ids, "<i8").tobytes()], pa.binary()),
                 pa.array([np.concatenate(values).astype("<i8").tobytes()], pa.binary()),
                 pa.array([np.sqrt((values[0].astype(float) ** 2).sum())], pa.float64())],
                names=["dims", "ids", "vectors", "longest"])

        for b in batches:
            for key, vector in zip(b.column(0).to_pylist(), b.column(1)):
                values = vector.values.to_numpy()
                ids, group = held.setdefault(len(values), ([], []))
                ids.append(key)
                group.append(values)
                if len(ids) == rows:
                    yield out(len(values))
        for dims in list(held):
            yield out(dims)

    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    ordered = (vectors.withColumn("length", length).repartitionByRange(F.desc("length"), "id")
               .sortWithinPartitions(F.desc("length"), "id").select("id", "vector"))
    return materialize(ordered.mapInArrow(run, BLOCK), "vector-blocks")


def exact_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products; through doubles where those hold every sum exactly."""
    top = float(np.abs(rows).max(initial=0)) * float(np.abs(query).max(initial=0)) * max(len(query), 1)
    return (rows.astype(float) @ query.astype(float)).astype(np.int64) if top < 2 ** 52 else rows @ query


class Bucket:
    """Vectors of similar length, longest first, with one sorted list for each coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        units = vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.order = np.argsort(units, 0)
        self.sorted = np.take_along_axis(units, self.order, 0)

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray:
        """Rows that may score ``least`` or more with ``query``."""
        everything = np.arange(len(self.ids))
        size = float(np.sqrt((query.astype(float) ** 2).sum()))
        if least <= 0 or not len(everything):
            return everything
        reach = size * self.lengths * (1 + 1e-9)
        long_enough = int(np.searchsorted(-reach, -least, "right"))
        if not long_enough:
            return everything[:0]
        cosine = min(1.0, least / reach[0])  # the bucket's local threshold
        unit = query / size
        slack = np.sqrt((1 - cosine ** 2) * np.maximum(0, 1 - unit ** 2)) + 1e-9
        focus = np.argsort(-np.abs(unit))[:4]
        spans = [(np.searchsorted(self.sorted[:, f], unit[f] * cosine - slack[f]) if unit[f] > 0 else 0,
                  np.searchsorted(self.sorted[:, f], unit[f] * cosine + slack[f], "right") if unit[f] < 0
                  else len(everything), f) for f in focus]
        low, high, f = min(spans, key=lambda s: s[1] - s[0])
        return everything[:long_enough] if long_enough <= high - low else self.order[low:high, f]

    def search(self, key: int, query: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
        """Up to ``k`` best scores of at least ``least``, as (score, id); ties go to smaller ids."""
        at = self.candidates(query, least)
        at = at[self.ids[at] != key]
        scores = exact_products(self.vectors[at], query)
        if len(at) > k:
            enough = np.partition(scores, len(at) - k)[len(at) - k]
            at, scores = at[scores >= enough], scores[scores >= enough]
        best = np.lexsort((self.ids[at], -scores))[:k]
        return [(s, i) for s, i in zip(scores[best].tolist(), self.ids[at[best]].tolist()) if s >= least]


def _matrix(ids: bytes, vectors: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(ids, "<i8")
    return keys, np.frombuffer(vectors, "<i8").reshape(len(keys), dims)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, rows: int = 4096) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``id`` (long) and ``vector`` (array of long).  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id, and a query is never its own result.  Null ids, null vectors and vectors holding nulls take no
    part, vectors of another dimension than the query's are not compared, and
    rows with equal ids and vectors count once.
    """
    ship_library(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
        return df.where(F.col("id").isNotNull() & whole).select("id", "vector").distinct()

    buckets = blocks(usable(vectors), rows)
    asked = blocks(usable(queries), rows).select(
        F.col("dims").alias("q_dims"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    # One block of vectors for each number of dimensions, the fullest.
    samples = buckets.groupBy("dims").agg(F.max_by(F.struct("ids", "vectors"), F.length("ids")).alias("sample"))
    asked = asked.join(F.broadcast(samples), F.col("q_dims") == F.col("dims")).select(
        "q_dims", "q_ids", "q_vectors", "sample.*")

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A first k-th score of each query, from one block of the vectors searched.

        ``need`` is the length below which no vector reaches it for any query of the block.
        """
        for b in batches:
            for dims, ids, data, *sample in zip(*(c.to_pylist() for c in b.columns)):
                keys, values = _matrix(ids, data, dims)
                bucket = Bucket(*_matrix(*sample, dims))
                floor = [found[-1][0] if len(found := bucket.search(i, q, k, -np.inf)) == k else -np.inf
                         for i, q in zip(keys.tolist(), values)]
                floor = np.array(floor, "<f8")
                sizes = np.sqrt((values.astype(float) ** 2).sum(1))
                need = np.where(floor > 0, floor / np.maximum(sizes, 1e-300), 0).min()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in ((dims, pa.int32()), (ids, pa.binary()), (data, pa.binary()),
                                                   (floor.tobytes(), pa.binary()), (need, pa.float64()))],
                    names=["q_dims", "q_ids", "q_vectors", "floor", "need"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = bucket = None
        for b in batches:
            for dims, ids, data, q_dims, q_ids, q_data, floor in zip(*(c.to_pylist() for c in b.columns)):
                if dims != q_dims:
                    continue
                if held != (ids, data):  # blocks of queries follow one another for the same bucket
                    held, bucket = (ids, data), Bucket(*_matrix(ids, data, dims))
                found = [(int(q), i, s)
                         for q, v, least in zip(*_matrix(q_ids, q_data, dims), np.frombuffer(floor, "<f8"))
                         for s, i in bucket.search(q, v, k, least)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))],
                    names=["query_id", "vec_id", "score"])

    seeded = materialize(asked.mapInArrow(seed, "q_dims int, q_ids binary, q_vectors binary, floor binary, need double"),
                         "queries")
    # Blocks of vectors meet the blocks of queries that they are long enough for: a few rows on either side.
    met = buckets.join(seeded, F.col("longest") * (1 + 1e-9) >= F.col("need"))
    found = met.drop("longest", "need").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
