"""Whitening of integer vectors, with exact sums from bit planes.

Each dimension is shifted so that its least value is zero and then taken apart
into bit planes.  The planes of many rows are packed into 64-bit words.  The
number of ones in the AND of two planes, weighted by the planes' powers of two,
gives a sum of products without any rounding.  Such sums are added over all
partitions and centred while they are whole numbers; only then does the
covariance become floating and get its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from touchline.session import ship_library
from touchline.sources.store import materialize

ROWS = 1 << 14  # rows packed together
MOST_BITS = 40  # wider ranges could exceed the 38 digits of a sum
LONG = 2 ** 63 - 1


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """(bits, dimensions, words): bit ``b`` of each dimension, 64 rows to a word."""
    rows, dims = values.shape
    padded = np.zeros((dims, -(-rows // 64) * 64), np.uint64)
    padded[:, :rows] = values.T
    planes = [np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1) for b in range(bits)]
    return np.ascontiguousarray(np.stack(planes)).view(np.uint64)


def plane_products(planes: np.ndarray) -> np.ndarray:
    """(weights, dimensions, dimensions): how often two dimensions have ones in planes whose powers add up to a weight.

    Only the upper triangle is filled.
    """
    bits, dims, _ = planes.shape
    out = np.zeros((2 * bits - 1, dims, dims), np.int64)
    for a in range(bits):
        for i in range(dims):
            out[a:a + bits, i, i:] += np.bitwise_count(planes[a, i] & planes[:, i:]).sum(axis=2, dtype=np.int64)
    return out


def scatter(vectors: DataFrame, low: np.ndarray, bits: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of rows, sums and sums of products of ``vector`` minus ``low``, all exact."""
    dims = len(low)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, [0] * dims, None
        for whole in batches:
            for a in range(0, whole.num_rows, ROWS):
                values = (matrix(whole.slice(a, ROWS).column(0)) - low).astype(np.uint64)
                planes = bit_planes(values, bits)
                counts = np.bitwise_count(planes).sum(axis=2, dtype=np.int64)
                count += len(values)
                sums = [s + sum(int(c) << b for b, c in enumerate(of)) for s, of in zip(sums, counts.T)]
                products = plane_products(planes) + (0 if products is None else products)
        if count:
            exact = sum((p.astype(object) * (1 << w) for w, p in enumerate(products)), np.zeros((dims, dims), object))
            rows = [(-1, -1, count), *((-1, j, s) for j, s in enumerate(sums)),
                    *((i, j, exact[i, j]) for i in range(dims) for j in range(i, dims))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int32()),
                 pa.array([Decimal(int(r[2])) for r in rows], pa.decimal128(38, 0))], ["i", "j", "total"])

    found = vectors.select("vector").mapInArrow(total, "i int, j int, total decimal(38,0)")
    known = {(r.i, r.j): int(r.total) for r in found.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    return (known[-1, -1], [known[-1, j] for j in range(dims)],
            [[known[min(i, j), max(i, j)] for j in range(dims)] for i in range(dims)])


def covariance(count: int, sums: list[int], products: list[list[int]]) -> np.ndarray:
    """Centred as whole numbers and rounded once, in the division."""
    return np.array([[(count * p - a * b) / (count * count) for p, b in zip(row, sums)] for row, a in zip(products, sums)])


def exact_deviations(values: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """For each row of ``values``, the sum over dimensions of (count * value - sum) squared; none beyond a long."""
    if count * int(np.abs(values).max(initial=0)) + max(map(abs, sums)) > LONG:
        exact = ((values.astype(object) * count - np.array(sums, object)) ** 2).sum(1).tolist()
        return [s if s <= LONG else None for s in exact]
    apart = values * count - np.array(sums)
    size = (apart.astype(float) ** 2).sum(1)
    out = (apart ** 2).sum(1).tolist()  # wraps around only where size says so
    for k in np.flatnonzero(size > 0.99 * LONG).tolist():
        exact = sum(int(x) ** 2 for x in apart[k]) if size[k] < 1.01 * LONG else LONG + 1
        out[k] = exact if exact <= LONG else None
    return out


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """Coordinates of integer vectors along their main directions, with unit variance and no correlation.

    ``vector_col`` is an array of long.  Returns, for each row and each component
    (numbered from 1 by falling variance): ``id_col``, ``component``, ``n`` (rows
    used), ``deviation`` (sum over dimensions of (n * value - sum) squared, exact;
    null if it exceeds a long), ``whitened``, ``explained`` (the component's share
    of all variance) and ``identity_error`` (how far the covariance of the results
    is from the identity at most).

    Null or empty vectors and vectors holding nulls take no part, nor do those that have another
    number of dimensions than most (the lower number if equally many).  Repeated rows count each
    time; null ids are kept.  A component without variance has null ``whitened`` and is left out of
    ``identity_error``.  Without usable rows, no rows are returned.  Only sums per pair of dimensions
    reach the driver.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    usable = F.col(f"`{vector_col}`")
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), usable.alias("vector")).where(
        (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
    sizes = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    schema = StructType([StructField(id_col, vectors.schema[id_col].dataType), *StructType.fromDDL(
        "component int, n long, deviation long, whitened double, explained double, identity_error double")])
    if sizes is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == sizes.dims)
    ends = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.min("x"), F.max("x")).orderBy("at").collect()
    low = np.array([e[1] for e in ends], np.int64)
    bits = max(int(e[2]) - int(e[1]) for e in ends).bit_length() or 1
    if bits > MOST_BITS:
        raise ValueError(f"values of one dimension lie up to 2^{bits} apart; 2^{MOST_BITS} is the most")

    count, sums, products = scatter(rows, low, bits)
    spread = covariance(count, sums, products)
    variances, directions = np.linalg.eigh(spread)
    order = np.argsort(-variances, kind="stable")[:components]
    variances, directions = variances[order], directions[:, order]
    whole = float(np.trace(spread))
    real = variances > max(whole, 0) * len(low) * np.finfo(float).eps
    scale = directions / np.sqrt(np.where(real, variances, np.inf))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # With least values taken off, whole numbers stay small; what is left of the mean is below one.
        base = np.array([s // count for s in sums])
        rest = np.array([s % count / count for s in sums])
        for b in batches:
            if b.num_rows:
                values = matrix(b.column(1)) - low
                places = (values - base - rest) @ scale
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.array(exact_deviations(values, count, sums), pa.int64()),
                     pa.array(places.tolist(), pa.list_(pa.float64()))], ["id", "deviation", "places"])

    out = StructType([rows.schema["id"], *StructType.fromDDL("deviation long, places array<double>")])
    placed = materialize(rows.mapInArrow(project, out), "whitened")
    kept = np.flatnonzero(real).tolist()
    pairs = [(i, j) for i in kept for j in kept if i <= j]
    error = None
    if pairs:
        found = placed.agg(*(F.covar_pop(F.col("places")[i], F.col("places")[j]) for i, j in pairs)).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
    shares = F.array(*(F.lit(float(v / whole) if whole > 0 else None).cast("double") for v in variances))
    has_variance = F.array(*(F.lit(bool(r)) for r in real))
    return placed.select("id", "deviation", F.posexplode("places").alias("at", "place")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).cast("int").alias("component"), F.lit(count).cast("long").alias("n"),
        "deviation", F.when(has_variance[F.col("at")], F.col("place")).alias("whitened"),
        shares[F.col("at")].alias("explained"), F.lit(error).cast("double").alias("identity_error"))
