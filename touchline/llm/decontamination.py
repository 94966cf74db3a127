"""Removing benchmark text from training documents.

Texts are compared as lower-case words.  Every run of ``window`` consecutive
words of a benchmark item goes into a hash set that each executor gets whole.
Documents are scanned once: a hashed window that the set knows is compared word
for word with the benchmark's own, so hashes alone decide nothing.

The set's size is checked.  A benchmark with more windows than ``most`` is dealt
into several sets, and the documents pass them one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm.batches import slices
from touchline.session import ship_library
from touchline.sources.store import materialize

# Digits, ASCII letters and every character beyond ASCII make up words; all else separates them.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
LOWER = bytes(c if WORD.fullmatch(bytes([c])) else 32 for c in range(256)).lower()
CHUNK = 1 << 20  # words looked at together
PASSAGE = 4096  # windows of a benchmark item that stay in one row
HITS = "array<struct<first:long,after:long>>"


def normalise(text: bytes) -> bytes:
    """The words of a UTF-8 text in lower case, with one space between them."""
    return b" ".join(text.translate(LOWER).split())


class Words:
    """Where the words of some normalised texts lie in one buffer, with hashes of runs of them."""

    def __init__(self, texts: list[bytes]):
        self.counts = np.array([t.count(b" ") + 1 if t else 0 for t in texts], np.int64)
        self.data = b" ".join(t for t in texts if t)
        self.padded = b"\0" * 8 + self.data + b"\0" * 8
        space = np.flatnonzero(np.frombuffer(self.data, np.uint8) == 32)
        self.start = np.append(0, space + 1)[:self.counts.sum()]
        self.end = np.append(space, len(self.data))[:len(self.start)]
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self, first: int, after: int) -> np.ndarray:
        """A hash of each word's length, first and last eight bytes; different words may share one."""
        at = np.ndarray(len(self.padded) - 7, "<u8", self.padded, strides=(1,))  # eight bytes from every place on
        start, end = self.start[first:after], self.end[first:after]
        spare = (8 * np.maximum(0, 8 - (end - start))).astype(np.uint64)
        h = (at[start + 8] << spare) * np.uint64(0x9E3779B97F4A7C15) + (at[end] >> spare) * np.uint64(0xC2B2AE3D27D4EB4F)
        h += (end - start).astype(np.uint64)
        return (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)

    def windows(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First words of all windows of ``size`` words within one text, and the windows' hashes."""
        for a in range(0, len(self.start) - size + 1, CHUNK):
            b = min(a + CHUNK, len(self.start) - size + 1)
            h = self.hashes(a, b + size - 1)
            total = np.zeros(b - a, np.uint64)
            for k in range(size):
                total = total * np.uint64(0x100000001B3) + h[k:k + b - a]
            total ^= total >> np.uint64(32)
            inside = self.owner[a:b] == self.owner[a + size - 1:b + size - 1]
            yield a + np.flatnonzero(inside), total[inside]


class WindowSet:
    """Benchmark windows of one size by hash, each with the items that hold it."""

    def __init__(self, words: Words, size: int, names: np.ndarray):
        first, hashes = map(np.concatenate, zip(*words.windows(size)))
        order = np.argsort(hashes, kind="stable")
        first, hashes = first[order], hashes[order]
        self.size, self.data = size, words.data
        a, b = words.start[first], words.end[first + size - 1]
        new = np.append(True, hashes[1:] != hashes[:-1])
        for k in np.flatnonzero(~new).tolist():  # the same hash: nearly always the same words
            new[k] = self.data[a[k]:b[k]] != self.data[a[k - 1]:b[k - 1]]
        self.hashes, self.start, self.end = hashes[new], a[new], b[new]
        self.cuts = np.append(np.flatnonzero(new), len(new))
        self.names = names[words.owner[first]]
        self.shift = np.uint64(64 - min(26, max(10, len(first).bit_length() + 4)))
        self.known = np.zeros(1 << (64 - int(self.shift)), bool)
        self.known[hashes >> self.shift] = True

    def find(self, words: Words) -> Iterator[tuple[int, int]]:
        """First word and number of each benchmark window that occurs in ``words``."""
        for first, hashes in words.windows(self.size):
            maybe = np.flatnonzero(self.known[hashes >> self.shift])
            at = np.searchsorted(self.hashes, hashes[maybe])
            same = self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes[maybe]
            for word, h, k in zip(first[maybe[same]].tolist(), hashes[maybe[same]].tolist(), at[same].tolist()):
                text = words.data[words.start[word]:words.end[word + self.size - 1]]
                while k < len(self.hashes) and self.hashes[k] == h:
                    if self.data[self.start[k]:self.end[k]] == text:
                        yield word, k
                    k += 1


class Benchmark:
    """All windows of some benchmark passages: full ones, and whole items that are shorter."""

    def __init__(self, passages: list[tuple[str, bytes]], window: int):
        self.names = sorted({name for name, _ in passages})
        number = {name: k for k, name in enumerate(self.names)}
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for name, text in passages:
            by_size.setdefault(min(window, text.count(b" ") + 1), []).append((name, text))
        self.sets = [WindowSet(Words([t for _, t in of]), size, np.array([number[name] for name, _ in of]))
                     for size, of in sorted(by_size.items())]

    def find(self, words: Words) -> tuple[dict[int, list], dict[int, set]]:
        """By text: the runs of words that windows cover, and the names of the items they come from."""
        runs: dict[int, list] = {}
        found: dict[int, set] = {}
        begin = np.cumsum(words.counts) - words.counts
        for windows in self.sets:
            for word, k in windows.find(words):
                text = int(words.owner[word])
                place = word - int(begin[text])
                runs.setdefault(text, []).append((place, place + windows.size))
                found.setdefault(text, set()).add((windows.size, k))
        items = {}
        by_size = {w.size: w for w in self.sets}
        for text, keys in found.items():
            parts = [by_size[size].names[by_size[size].cuts[k]:by_size[size].cuts[k + 1]] for size, k in keys]
            items[text] = {self.names[n] for n in np.unique(np.concatenate(parts)).tolist()}
        return runs, items


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching runs put together, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    """A text without the given runs of its words, from the first letter of a run to the last."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for a, b in runs:
        kept.append(text[at:places[a][0]])
        at = places[b - 1][1]
    return b"".join([*kept, text[at:]])


def passages(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``name`` and normalised ``words`` of all items; long ones in pieces that share ``window - 1`` words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, 1):
                rows = []
                for name, text in zip(*(c.to_pylist() for c in b.columns)):
                    words = normalise(text).split(b" ") if normalise(text) else []
                    for a in range(0, max(1, len(words) - window + 1) if words else 0, PASSAGE):
                        rows.append((name, b" ".join(words[a:a + PASSAGE + window - 1])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())],
                    ["name", "words"])

    name = F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")
    return items.select(name.alias("name"), text.alias("text")).mapInArrow(cut, "name string, words binary")


def _scan(docs: DataFrame, items: DataFrame, window: int, id_col: str, text_col: str, item_id: str, item_text: str,
          most: int, clean: bool, keep: list[str]) -> DataFrame:
    """``row`` (the columns to keep), ``text``, ``n_words``, ``hits`` and ``items`` of every document."""
    spark = docs.sparkSession
    ship_library(spark)
    pieces = passages(items, window, item_id, item_text).distinct()
    pieces = materialize(pieces.withColumn("size", F.length("words") - F.length(F.translate(
        F.col("words").cast("string"), " ", "")) + 1), "benchmark-passages")
    total = pieces.agg(F.sum("size")).first()[0] or 0
    parts = -(-total // most) or 1
    out = StructType([docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row")).schema[0],
                      *StructType.fromDDL(f"text binary, n_words long, hits {HITS}, items array<string>")])
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"),
                       F.lit(0).cast("long").alias("n_words"), F.array().cast(HITS).alias("hits"),
                       F.array().cast("array<string>").alias("items"))

    def look(rows: DataFrame, part: int) -> DataFrame:
        own = pieces.where(F.pmod(F.xxhash64("name", "words"), F.lit(parts)) == part).select("name", "words").collect()
        known = spark.sparkContext.broadcast(Benchmark([(r[0], bytes(r[1])) for r in own], window))
        last = part == parts - 1

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for b in slices(whole, 1):
                    texts = b.column(1).to_pylist()
                    words = Words([normalise(t) for t in texts])
                    runs, names = known.value.find(words)
                    hits = [[(h["first"], h["after"]) for h in before] for before in b.column(3).to_pylist()]
                    found = b.column(4).to_pylist()
                    for k in runs:
                        hits[k] = merged(hits[k] + runs[k])
                        found[k] = sorted(names[k].union(found[k]), key=str.encode)
                    if last:
                        texts = [without(t, h) if h and clean else t if clean else None for t, h in zip(texts, hits)]
                    yield pa.RecordBatch.from_arrays(
                        [b.column(0), pa.array(texts, pa.binary()), pa.array(words.counts),
                         pa.array([[{"first": a, "after": z} for a, z in h] for h in hits], b.schema.field(3).type),
                         pa.array(found, b.schema.field(4).type)], out.names)

        rows = rows.mapInArrow(scan, out)
        return rows if last else materialize(rows, "scanned-documents")

    return reduce(look, range(parts), rows)


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", most: int = 4_000_000) -> DataFrame:
    """What each document shares with a benchmark.

    Returns one row for every row of ``docs``: ``id_col``, ``n_words``, ``hits``
    (runs of words that ``window`` consecutive words of an item cover, from
    ``first`` to before ``after``) and ``items`` (ids of the items with such
    windows, as text in order).  An item with fewer words counts as one window;
    one without words never occurs.  Null texts have no words, a null item id is
    written as empty text, equal rows give equal results, other columns are
    ignored, an empty benchmark hits nothing and an empty table gives no rows.
    Each executor holds the windows of up to about ``most`` benchmark words at a time.
    """
    found = _scan(docs, items, window, id_col, text_col, item_id, item_text, most, False, [id_col])
    return found.select(F.col(f"row.`{id_col}`"), "n_words", "hits", "items")


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, whole: bool = False, id_col: str = "doc_id",
                  text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                  most: int = 4_000_000) -> DataFrame:
    """``docs`` without the words that ``contamination`` finds or, if ``whole``, without the documents that hold any.

    All columns stay.  Nulls, odd and empty tables are handled as there, and a null text stays null.
    """
    found = _scan(docs, items, window, id_col, text_col, item_id, item_text, most, not whole, docs.columns)
    if whole:
        return found.where(F.size("hits") == 0).select("row.*")
    text = F.when(F.size("hits") > 0, F.col("text").cast("string")).otherwise(F.col(f"row.`{text_col}`"))
    return found.select(*(text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))
