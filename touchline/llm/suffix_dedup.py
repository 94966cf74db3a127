"""Removing every passage that also occurs elsewhere, exactly, through suffix arrays.

All windows of ``length`` bytes of all texts are compared.  Consecutive windows
that have the same smallest hash of a few letters at the same place, all in their
first or all in their second half, form a stretch.  Such windows have more than
half of their bytes in common, and the hash of these is the stretch's key.  Equal
windows always lie in stretches with the same key, so only stretches whose key
occurs again can hold a repeat, and only these are compared:

1. A stretch that occurs as a whole more than once is repeated throughout.
2. Different stretches with the same key are cut into blocks that line up at
   the place of the hash.  A suffix array over the blocks shows which runs of
   blocks occur twice; the few bytes before and after such runs decide about
   the windows that do not start at a block.
3. A passage in very many texts gives one key very many different stretches.
   These are divided into parts of fewer windows, which have more bytes in
   common and so get keys of their own, and the parts are compared likewise.

Passages of so many words are found in the same way, with every word replaced
by a number of fixed width.  Lists that are gathered belong to one text and are
no longer than it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm.batches import slices
from touchline.llm.suffix_array import suffix_array
from touchline.session import ship_library
from touchline.sources.store import materialize, written

GRAM = 16  # letters under one hash
WORD = 8  # bytes of a word's number
CHUNK = 1 << 20  # windows of a text looked at together
TOGETHER = 4096  # different stretches that are compared under one key
WIDTHS = (16, 1)  # windows in the parts of stretches whose key has more
FOUND = "id long, mark long, start long, windows int, place int, key long, content long"


def gram_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from every position on."""
    h = np.frombuffer(data, np.uint8).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    n, factor = 1, 0xBF58476D1CE4E5B9
    while n < GRAM:
        h = h[:-n] * np.uint64(factor) + h[n:]
        h ^= h >> np.uint64(31)
        n, factor = 2 * n, (factor * factor + 2) % (1 << 64)
    return h


def word_numbers(data: bytes) -> bytes:
    """The 64-bit hashes of all words, one after the other; words are what white space parts."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, data.split()), np.uint64).tobytes()


def word_span(bounds: list[tuple[int, int]], start: int, end: int) -> tuple[int, int]:
    """Where the words lie whose numbers are whole between ``start`` and ``end``."""
    return bounds[-(-start // WORD)][0], bounds[end // WORD - 1][1]


def sliding_minimum(a: np.ndarray, width: int) -> np.ndarray:
    n = 1
    while 2 * n <= width:
        a = np.minimum(a[:-n], a[n:])
        n *= 2
    return np.minimum(a[:len(a) - width + n], a[width - n:]) if width > n else a


def stretches(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First window, number of windows, place of the smallest hash after the first window, and key."""
    last = length - GRAM  # where a smallest hash can be at most
    half = last // 2 + 1
    bits = np.uint64((CHUNK + length).bit_length())
    for base in range(0, len(data) - length + 1, CHUNK):
        h = gram_hashes(data[base:base + CHUNK + length - 1])
        place = np.arange(len(h), dtype=np.uint64)
        low = sliding_minimum(h >> bits << bits | place, last + 1) & ((np.uint64(1) << bits) - np.uint64(1))
        low = low.astype(np.int64)
        second = low - np.arange(len(low)) >= half
        start = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (second[1:] != second[:-1])))
        at, second = low[start], second[start]
        common = base + at - second * half
        end = base + at - np.where(second, last, half - 1) + length
        keys = [xxhash.xxh3_64_intdigest(data[a:b], int(s)) for a, b, s in zip(common.tolist(), end.tolist(), second)]
        yield base + start, np.diff(np.append(start, len(low))), at - start, np.array(keys, np.uint64).view(np.int64)


def narrower(data: bytes, place: int, length: int, width: int) -> Iterator[tuple[int, int, int, int, int]]:
    """A stretch in parts of at most ``width`` windows: start, windows, place, key and content.

    Parts are told by how far their windows start before the smallest hash, so
    equal windows of two stretches come into parts with the same key.
    """
    first, end = place, place - (len(data) - length + 1)
    while first > end:
        low = first // width * width
        last = max(low, end + 1)
        common = data[place - low:place - low - width + 1 + length]
        yield (place - first, first - last + 1, first, xxhash.xxh3_64_intdigest(common, low),
               xxhash.xxh3_64_intdigest(data[place - first:place - last + length]))
        first = last - 1


def repeated_windows(keys: np.ndarray, texts: list[bytes], places: np.ndarray, length: int) -> np.ndarray:
    """Where, in the texts joined together, windows start that occur twice among texts of one key."""
    block = next(b for b in range(16, 0, -1) if length % b == 0)
    full = length // block
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    first = places % block
    counts = (sizes - first) // block
    text = np.repeat(np.arange(len(texts)), counts + 1)  # one more for what separates texts
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts + 1) - counts - 1, counts + 1)
    real = nth < counts[text]
    at = starts[text] + first[text] + nth * block

    def numbers(rows: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of bytes in order within groups, and which of them differ from the one before."""
        wide = np.zeros((len(rows), 16), np.uint8)
        wide[:, :rows.shape[1]] = rows
        a, b = wide.view("<u8").T
        order = np.lexsort((a, b, group))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(group[order]) != 0) | (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
        return order, new

    symbols = np.zeros(len(text), np.int64)
    rows = data[at[real][:, None] + np.arange(block)]
    order, new = numbers(rows, keys[text[real]])
    named = np.empty(len(order), np.int64)
    named[order] = np.cumsum(new)
    symbols[real] = named
    array = suffix_array(symbols)

    a, b = array[:-1], array[1:]
    alike = np.arange(len(a))
    long_enough = []
    for k in range(full):
        if k == full - 1:
            long_enough.append(alike)
        inside = np.maximum(a[alike], b[alike]) + k < len(symbols)
        alike = alike[inside]
        alike = alike[(symbols[a[alike] + k] == symbols[b[alike] + k]) & (symbols[a[alike] + k] > 0)]
    twice = np.zeros(len(symbols), bool)
    twice[a[alike]] = twice[b[alike]] = True
    found = [at[twice]]
    if block > 1:
        apart = np.ones(len(array), bool)
        apart[long_enough[0] + 1] = False
        cluster = np.cumsum(apart) - 1
        open_ends = ~(twice[array] & np.append(False, twice[:-1])[array])
        some = (np.bincount(cluster) > 1) & (np.bincount(cluster, open_ends) > 0)
        chosen = some[cluster]
        at, cluster, text = at[array[chosen]], cluster[chosen], text[array[chosen]]
        for before in range(1, block):
            window = at - before
            ok = (window >= starts[text]) & (window + length <= starts[text] + sizes[text])
            window, group = window[ok], cluster[ok]
            ends = np.append(np.arange(before), np.arange(length - block + before, length))
            order, new = numbers(data[window[:, None] + ends], group)
            last = np.append(new[1:], True)
            found.append(window[order[~(new & last)]])
    return np.unique(np.concatenate(found))


def _spans(ids: list, marks: list, from_: list, keys: list, places: list, whole: list, texts: list[bytes],
           length: int) -> pa.RecordBatch:
    """Repeated spans of the stretches that are not known to be repeated throughout."""
    starts = repeated_windows(np.array(keys), texts, np.array(places), length)
    new = np.diff(starts, prepend=-length - 1) >= length
    first, last = starts[new], starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)] if len(starts) else starts
    begin = np.cumsum([0, *map(len, texts)])
    owner = np.searchsorted(begin, first, "right") - 1
    rows = [(ids[o], marks[o], from_[o] + a, from_[o] + b + length)
            for o, a, b in zip(owner.tolist(), (first - begin[owner]).tolist(), (last - begin[owner]).tolist())
            if not whole[o]]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([],) * 4)],
                                      ["id", "mark", "start", "end"])


def with_spans(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """``texts`` joined with the last column of ``other``, which also has their ``id`` and ``mark``."""
    other = other.select(F.col("id").alias("id2"), F.col("mark").alias("mark2"), other.columns[-1])
    return texts.join(other, (F.col("mark") == F.col("mark2")) & F.col("id").eqNullSafe(F.col("id2")), how)


def repeated_spans(texts: DataFrame, length: int, together: int, recode: Callable[[bytes], bytes] | None = None) -> DataFrame:
    """``id``, ``mark``, ``start`` and ``end`` of all that ``length`` bytes cover which start more than once.

    With ``recode``, all this is about the bytes that it makes of each text.
    """
    names = ["id", "mark", "start", "windows", "place", "key", "content"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, 2):
                ids, marks, parts, contents = [], [], [], []
                for key, mark, data in zip(*(c.to_pylist() for c in b.columns)):
                    data = recode(data) if recode else data
                    for part in stretches(data, length):
                        parts.append(part)
                        ids += [key] * len(part[0])
                        marks += [mark] * len(part[0])
                        contents += [xxhash.xxh3_64_intdigest(data[s:s + n + length - 1])
                                     for s, n in zip(part[0].tolist(), part[1].tolist())]
                if parts:
                    start, windows, place, keys = map(np.concatenate, zip(*parts))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(marks, pa.int64()), pa.array(start),
                         pa.array(windows.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(keys),
                         pa.array(np.array(contents, np.uint64).view(np.int64))], names)

    def recoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, 2):
                data = pa.array(map(recode, b.column(2).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), data, b.column(3)], b.schema.names)

    def with_bytes(distinct: DataFrame, keys: DataFrame) -> DataFrame:
        """The different stretches under ``keys`` and their bytes."""
        wanted = (distinct.join(keys, "key", "left_semi").select("one.*", "key", (F.col("n") > 1).alias("whole"))
                  .groupBy("id", "mark").agg(F.collect_list(F.struct("start", "windows", "place", "key", "whole")).alias("parts")))
        stretch = F.col("part.start") + 1
        found = with_spans(texts, wanted, "inner").select("id", "mark", "data", "parts")
        found = found.mapInArrow(recoded, found.schema) if recode else found
        return found.select("id", "mark", "data", F.explode("parts").alias("part")).select(
            "id", "mark", "part.start", "part.key", "part.place", "part.whole",
            F.substring("data", stretch.cast("int"), F.col("part.windows") + length - 1).alias("data"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = [[] for _ in range(7)]
        size = 0
        for whole in batches:
            for row in zip(*(c.to_pylist() for c in whole.columns)):
                if size > 3_000_000 and row[3] != held[3][-1]:
                    yield _spans(*held, length)
                    held, size = [[] for _ in range(7)], 0
                for column, value in zip(held, row):
                    column.append(value)
                size += len(row[-1])
        if size:
            yield _spans(*held, length)

    def divide(width: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows = [(key, mark, start + a, n, at, k, content)
                        for key, mark, start, _, place, _, data in zip(*(c.to_pylist() for c in b.columns))
                        for a, n, at, k, content in narrower(data, place, length, width)]
                *plain, keys, contents = zip(*rows) if rows else ([],) * 7
                types = [pa.int64()] * 3 + [pa.int32()] * 2
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, t) for c, t in zip(plain, types)),
                     *(pa.array(np.array(c, np.uint64).view(np.int64)) for c in (keys, contents))], names)
        return run

    def spans_among(found: DataFrame, widths: tuple[int, ...]) -> DataFrame:
        """Repeated spans of stretches; ``widths`` are those into which they can still be divided."""
        with written(found, "stretches") as found:
            # Written first, so that the join reads plain tables and Spark can split a frequent key.
            again = materialize(found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "shared-keys")
            found = materialize(found.join(again, "key", "left_semi"), "shared-stretches")
        distinct = materialize(found.groupBy("key", "content").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "mark", "start", "windows", "place")).alias("one")),
            "distinct-stretches")
        spans = found.join(distinct.where("n > 1").select("key", "content"), ["key", "content"], "left_semi").select(
            "id", "mark", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
        if not widths:  # single windows are repeated as a whole or not at all
            return spans
        several = materialize(distinct.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "varied-keys")
        many = several.where(F.col("kinds") > together)
        if not many.isEmpty():
            parts = with_bytes(distinct, many).mapInArrow(divide(widths[0]), FOUND)
            spans = spans.unionByName(spans_among(parts, widths[1:]))
        edges = with_bytes(distinct, several.where(F.col("kinds") <= together)).repartition("key").sortWithinPartitions(
            "key").mapInArrow(compare, "id long, mark long, start long, end long")
        return spans.unionByName(edges)

    return spans_among(texts.mapInArrow(cut, FOUND), WIDTHS)


def repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
            others: list[str] | None = None, together: int = TOGETHER, decoded: bool = False,
            words: int | None = None) -> DataFrame:
    """The texts without their repeated passages.

    Every byte covered by ``length`` bytes that also start anywhere else goes,
    in the same text too; all is judged on the texts as they are given.  Texts
    are UTF-8 bytes and a null one is empty.  Returns ``id_col`` (a long),
    ``kept`` (the remaining bytes, binary), ``n_bytes``, ``n_removed`` and
    ``n_spans`` for every row.  A repeated row is a repeat like any other, other
    columns are ignored, and an empty table gives no rows.  ``together`` bounds how
    many different stretches one task compares under one key.  With ``decoded``,
    ``kept`` is text, without parts of a character left at a cut.  With ``words``,
    so many words in a row that also start anywhere else go as well, however few
    bytes they have and whatever white space is between them.
    """
    if length < 2 * GRAM or words is not None and words * WORD < 2 * GRAM:
        raise ValueError(f"passages must have {2 * GRAM} bytes and {2 * GRAM // WORD} words at least")
    ship_library(docs.sparkSession)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    # A null id is told apart from all others by its text's mark alone.
    mark = F.xxhash64(text, F.isnull(f"`{id_col}`"))
    row = F.struct(*(F.col(f"`{c}`") for c in [id_col, *(others or [])]))
    all_texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), mark.alias("mark"),
                            F.encode(text, "UTF-8").alias("data"), row.alias("row"))
    texts = all_texts.drop("row")
    spans = repeated_spans(texts, length, together).withColumn("in_words", F.lit(False))
    if words:
        spans = spans.unionByName(
            repeated_spans(texts, words * WORD, together, word_numbers).withColumn("in_words", F.lit(True)))
    removed = spans.groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end", "in_words")).alias("spans"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, 1):
                rows = []
                for data, gone in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                    edge = np.zeros(len(data) + 1, np.int32)
                    bounds = [m.span() for m in re.finditer(rb"\S+", data)] if any(s["in_words"] for s in gone or ()) else []
                    for s in gone or ():
                        start, end = word_span(bounds, s["start"], s["end"]) if s["in_words"] else (s["start"], s["end"])
                        edge[start] += 1
                        edge[end] -= 1
                    out = np.cumsum(edge[:-1]) > 0
                    kept = np.frombuffer(data, np.uint8)[~out].tobytes() if gone else data
                    spans = int((np.diff(out, prepend=False) & out).sum())
                    rows.append((kept.decode("utf-8", "ignore") if decoded else kept, len(data), len(data) - len(kept), spans))
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.string() if decoded else pa.binary(), *[pa.int64()] * 3)))],
                    ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    last = with_spans(all_texts, removed, "left").select("row", "data", "spans")
    schema = StructType([last.schema["row"], *StructType.fromDDL(
        f"kept {'string' if decoded else 'binary'}, n_bytes long, n_removed long, n_spans long")])
    return last.mapInArrow(clean, schema)


def drop_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                 words: int | None = None) -> DataFrame:
    """All rows and columns of ``docs``, texts without the passages that ``repeats`` removes.

    Parts of a character left at a cut are dropped too.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    found = repeats(docs, length, id_col, text_col, others, decoded=True, words=words)
    return found.select(*(F.col("kept").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))
