"""Packing documents into training sequences of a fixed size by length patterns.

Only the histogram of piece lengths matters for a plan, and it has no more bins
than a sequence has tokens.  Patterns of a few lengths that fill a sequence are
enumerated, their repeat counts are fitted to the histogram by non-negative
least squares and rounded down, and what is left is packed best-fit.  The plan
says, for each length, which sequence the n-th piece of that length goes to;
pieces are numbered within their length by prefix sums over partitions, so no
task sees more than its own rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.batches import slices
from touchline.llm.words import library_tokenizer
from touchline.session import ship_library
from touchline.sources.store import materialize


def fill_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Pairs and triples of the given lengths that fill ``size`` exactly; 0 stands for no piece."""
    there = np.zeros(size + 1, bool)
    there[lengths] = True
    there[0] = True
    a, b = np.meshgrid(lengths, np.append(0, lengths), indexing="ij")
    c = size - a - b
    ok = (a >= b) & (b >= c) & (c >= 0)
    ok &= there[np.where(ok, c, 0)]
    return np.stack([a[ok], b[ok], c[ok]], 1)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 600) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern whose lengths come closest to the histogram.

    Long pieces weigh more, since short ones that are left over fit in anywhere.
    Accelerated projected gradient; the matrix of patterns is only ever applied.
    """
    bins, flat = len(histogram), patterns.ravel()
    weight = (np.arange(bins) / bins) ** 4
    target = histogram * weight

    def lengths_of(x: np.ndarray) -> np.ndarray:
        return np.bincount(flat, np.repeat(x, 3), bins) * weight

    def back(r: np.ndarray) -> np.ndarray:
        return (r * weight)[flat].reshape(-1, 3).sum(1)

    v = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        v = back(lengths_of(v / np.linalg.norm(v)))
    step = 1 / (1.05 * np.linalg.norm(v))
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - step * back(lengths_of(y) - target))
        grown = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y, x, t = new + (t - 1) / grown * (new - x), new, grown
    return x


def best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts by length: contents of a sequence, and how many are like it."""
    open_by_space: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)

    def put(space: int, contents: tuple[int, ...], n: int) -> None:
        open_by_space[space][contents] = open_by_space[space].get(contents, 0) + n

    for length in range(size, 0, -1):
        todo = int(left[length])
        while todo:
            space = min((s for s, g in open_by_space.items() if s >= length and g), default=None)
            if space is None:
                each = min(size // length, todo)
                put(size - each * length, (length,) * each, todo // each)
                todo %= each
                continue
            contents, n = open_by_space[space].popitem()
            each = min(space // length, todo)
            used = min(n, todo // each)
            if n > used:
                put(space, contents, n - used)
            put(space - each * length, contents + (length,) * each, used)
            todo -= used * each
    return [(c, n) for g in open_by_space.values() for c, n in g.items()]


def _with_residuals(groups: list, histogram: np.ndarray, share: float, size: int) -> list:
    """``share`` of the repeats of each pattern, and all other pieces best-fit."""
    left, kept = histogram.astype(np.int64).copy(), []
    left[0] = 0
    for contents, n in groups:
        n = n if contents == (size,) else int(n * share)
        if n:
            kept.append((contents, n))
            for length in contents:
                left[length] -= n
    return kept + best_fit(left, size)


def plan(histogram: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """Where pieces go, from their counts by length (index 0 to ``size``).

    Rows of the result: length, first piece number of that length, first
    sequence, offset; piece numbers from there on go to the sequences that
    follow.  Also returns the number of sequences.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    groups: list[tuple[tuple[int, ...], int]] = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    lengths = np.flatnonzero(left)
    patterns = fill_patterns(lengths, size) if len(lengths) else np.zeros((0, 3), int)
    if len(patterns):
        counts = fit_counts(patterns, left)
        for k in np.argsort(-counts, kind="stable"):
            if counts[k] < 1:
                break
            contents = tuple(int(n) for n in patterns[k] if n)
            n = min(int(counts[k]), *(int(left[m]) // contents.count(m) for m in contents))
            if n:
                groups.append((contents, n))
                np.subtract.at(left, list(contents), n)
    # Few repeats are given back where whole patterns leave long pieces without a partner.
    trials = [_with_residuals(groups, histogram, share, size) for share in (1, 0.9, 0.75, 0.5, 0.25)]
    groups = min(trials, key=lambda t: sum(n for _, n in t))
    used, first, rows = np.zeros(size + 1, np.int64), 0, []
    for contents, n in groups:
        offset = 0
        for length in contents:
            rows.append((length, used[length], first, offset))
            used[length] += n
            offset += length
        first += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4), first


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token pieces of at most ``size``: a longer one is cut, its first piece is the short one.

    Each text's ids are followed by ``end_id``; a null text counts as empty.
    ``ids`` holds little-endian unsigned 32-bit integers.  ``part`` and ``nth``
    number the pieces of one length within a partition, from 0.
    """
    ship_library(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = library_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64).tolist()
        for whole in batches:
            for batch in slices(whole, 1):
                rows: list[tuple] = []
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for doc, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(texts)):
                    ids += end
                    start, n = 0, len(ids) // 4
                    for piece, stop in enumerate(range((n - 1) % size + 1, n + 1, size)):
                        length = stop - start
                        rows.append((doc, piece, start, length, ids[start * 4:stop * 4], part, seen[length]))
                        seen[length] += 1
                        start = stop
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary(),
                        pa.int32(), pa.int64()))],
                    names=[id_col, "piece", "start", "length", "ids", "part", "nth"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(
        run, f"`{id_col}` {key}, piece int, start long, length long, ids binary, part int, nth long")


def place(pieces: DataFrame, size: int) -> DataFrame:
    """``sequence_id`` and ``offset`` for each row of ``pieces``, which has ``length``, ``part`` and ``nth``.

    ``pieces`` is read twice and must give the same rows each time, as a
    written table does.  An empty table stays empty.
    """
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(counts.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "lengths")
    histogram = np.zeros(size + 1, np.int64)  # at most ``size`` rows reach the driver
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    slots, _ = plan(histogram, size)
    keys = slots[:, 0] << 48 | slots[:, 1]
    names = pieces.columns
    numbered = (pieces.join(counts.select("length", "part", "base"), ["length", "part"])
                .select(*names, (F.col("base") + F.col("nth")).alias("number")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length = b.column(b.schema.get_field_index("length")).to_numpy()
            number = b.column(b.num_columns - 1).to_numpy()
            at = slots[np.searchsorted(keys, length << 48 | number, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array(at[:, 2] + number - at[:, 1]), pa.array(at[:, 3])],
                names=[*names, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack every whole text into as few sequences of at most ``size`` tokens as the patterns allow.

    One row per piece: ``doc_id``, ``piece``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A
    null or empty text is one piece of the end token.  Repeated rows are packed
    as often as they occur, other columns are ignored, and an empty table gives
    no rows.
    """
    pieces = token_pieces(docs, tokenizer_path, size, end_id)
    # The checksum is taken where the ids are made; ids themselves are not written.
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = place(materialize(pieces, "pieces"), size)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
