"""SimHash near-duplicates through a byte-position inverted index.

A fingerprint has 64 bits in eight bytes.  Fingerprints that differ in at most
``distance`` bits share at least ``8 - distance`` bytes in place.  Each distinct
fingerprint is posted under several sets of positions and the bytes there,
chosen so that any two with that many shared bytes meet in some posting list.
In a list, shared bytes are tallied for each pair, pairs that reach the
guaranteed minimum are kept, and their differing bits are counted.  A list
leaves one link for each member at most: members linked to each other hang on
the smallest of them.  A long list is divided by one more byte position, which
any pair to be linked shares as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import map_texts
from touchline.llm.components import connected_components
from touchline.session import ship_library
from touchline.sources.store import materialize, row_places

PLACE = "place of the row"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, shingle: int = 4) -> int:
    """64 bits: each set where most hashes of the text's word shingles have it; 0 without words."""
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(b" ".join(words), 42)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-shingle]).tolist()
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``bits``, the fingerprint as a signed long, for every whole text."""
    def run(_: pa.Array, texts: list[str]) -> dict:
        return {"bits": np.array([fingerprint(t, shingle) for t in texts], "<u8").view("<i8")}

    return map_texts(docs, run, "bits long", id_col, text_col)


def posting_positions(shared: int, width: int) -> list[tuple[int, ...]]:
    """Sets of ``width`` byte positions such that any ``shared`` positions include one of them."""
    todo = {frozenset(c) for c in combinations(range(8), shared)}
    found = []
    while todo:
        best = max(combinations(range(8), width), key=lambda p: sum(set(p) <= t for t in todo))
        todo = {t for t in todo if not set(best) <= t}
        found.append(best)
    return found


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one it is linked to, over any number of links."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, up := root[root]):
            root = up
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _links_in_lists(keys: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints under the same key; ``keys`` are in order."""
    as_bytes = bits.view(np.uint8).reshape(-1, 8)
    at = np.arange(len(keys))
    a, b, held = [np.zeros(0, int)], [np.zeros(0, int)], 0
    apart = 1
    while True:
        at = at[:np.searchsorted(at, len(keys) - apart)]
        at = at[keys[at] == keys[at + apart]]
        if not len(at):
            break
        for part in np.array_split(at, len(at) // 500_000 + 1):
            tally = (as_bytes[part] == as_bytes[part + apart]).sum(1)
            part = part[tally >= 8 - distance]
            part = part[np.bitwise_count(bits[part] ^ bits[part + apart]) <= distance]
            a.append(part)
            b.append(part + apart)
            held += len(part)
        if held > 4_000_000:  # what hangs together needs no more than one link for each member
            root = local_roots(len(keys), np.concatenate(a), np.concatenate(b))
            a, b, held = [np.arange(len(keys))], [root], 0
        apart += 1
    root = local_roots(len(keys), np.concatenate(a), np.concatenate(b))
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return bits[linked].view(np.int64), bits[root[linked]].view(np.int64)


def byte_mask(positions: Iterable[int]) -> int:
    """The bits of the bytes at ``positions``, as a signed long."""
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def divide_long_lists(posted: DataFrame, sets: list[tuple[int, ...]], long_list: int) -> DataFrame:
    """``posted`` with every list of over ``long_list`` members divided by each byte outside its own positions."""
    many = materialize(posted.groupBy("key").count().where(F.col("count") > long_list)
                       .select("key", F.lit(True).alias("long")), "long-lists")
    others = F.array(*(F.array(*(F.lit(byte_mask([p])).cast("long") for p in range(8) if p not in s)) for s in sets))
    divided = F.transform(F.get(others, "nth"), lambda byte: F.xxhash64("key", byte, F.col("bits").bitwiseAND(byte)))
    return posted.join(many, "key", "left").select(
        F.explode(F.when(F.col("long"), divided).otherwise(F.array("key"))).alias("key"), "bits")


def links(bits: DataFrame, distance: int = 4, width: int = 3, long_list: int = 1024) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``distance`` bits, for distinct ``bits``.

    Not every such pair has a row of its own, but a chain of rows joins it.
    Posting lists of over ``long_list`` members are divided where pairs are sure
    to share more than ``width`` bytes; the links join the same fingerprints.
    """
    if not 0 <= distance <= 8 - width:
        raise ValueError(f"{width} shared bytes are sure only up to {8 - width} differing bits")
    ship_library(bits.sparkSession)
    sets = posting_positions(8 - distance, width)

    keys = (F.struct(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(byte_mask(p)))).alias("key"), F.lit(i).alias("nth"))
            for i, p in enumerate(sets))
    posted = bits.select(F.inline(F.array(*keys)), "bits")
    if width < 8 - distance:
        posted = divide_long_lists(posted, sets, long_list)
    posted = posted.select("key", "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def out(k: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in _links_in_lists(k, v, distance)], ["a", "b"])

        for batch in batches:
            keys = np.append(keys, batch.column(0).to_numpy())
            values = np.append(values, batch.column(1).to_numpy().view(np.uint64))
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last list may go on
            if whole > 100_000:
                yield out(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        yield out(keys, values)

    return posted.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` for every row.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id that links reach.  Texts without words,
    null ones included, have the fingerprint zero.  Repeated rows come out as
    often as they go in; a null id is never a component's id unless all are
    null.  An empty table gives no rows.
    """
    marked = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    roots = connected_components(links(marked.select("bits").distinct(), distance))
    marked = materialize(
        marked.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
        .select(F.col(f"`{id_col}`").alias("id"), "bits", F.coalesce("root", "bits").alias("root")), "groups")
    smallest = marked.groupBy("root").agg(F.min("id").alias("component_id"))
    return marked.join(smallest, "root").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` of each group, with all its columns: the one with the smallest id.

    A null id comes after all others.  If rows repeat an id as well, one of them is kept.
    """
    docs, place = row_places(docs)
    order = F.struct(F.isnull(f"`{id_col}`").alias("none"), F.col(f"`{id_col}`").alias("id"), place.alias("row"))
    gone = (near_duplicates(docs.select(order.alias("order"), F.col(f"`{text_col}`").alias("text")),
                            shingle, distance, "order", "text")
            .where(F.col("order.row") != F.col("component_id.row")).select(F.col("order.row").alias(PLACE)))
    return docs.withColumn(PLACE, place).join(gone, PLACE, "left_anti").drop(PLACE)
