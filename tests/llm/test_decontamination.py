"""Benchmark passages in documents, against a word-by-word search."""

from __future__ import annotations

import random
import re

import pytest

from touchline.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow(docs, items, window):
    """By document: hit words, and the items found."""
    known = {}
    for name, text in items:
        w = words(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            known.setdefault(tuple(w[k:k + window]), set()).add(name or "")
    out = []
    for text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in known}:
            for k in range(len(w) - size + 1):
                if names := known.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= names
        out.append((len(w), hit, sorted(found, key=str.encode)))
    return out


@pytest.fixture(scope="module")
def tables(spark):
    # Made up for this test: words of a tiny language, so that passages recur by chance and by copying.
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choices(["to", "To-day", "é", "日本", "x" * 30, "x" * 29 + "y", "a1", "b"], k=n))
    items = [(str(i), say(rng.choice([2, 5, 9, 14, 40]))) for i in range(12)]
    items += [("12", items[0][1].upper()), ("13", None), ("14", " .,- "), ("15", ""), (None, say(12)), ("15", items[3][1])]
    docs = [None, "", "...", say(3), say(60), items[2][1], "start, " + items[4][1].replace(" ", " \n ") + "! end"]
    docs += [say(30) + " " + rng.choice(items[:12])[1] + "; " + say(20) for _ in range(40)] + [say(3000)] * 2
    columns = "doc_id long, text string, hits string, row string, items string"
    return (spark.createDataFrame([(i, t, None, "r", "x") for i, t in enumerate(docs)], columns), docs,
            spark.createDataFrame([(n, t, 1) for n, t in items], "item_id string, text string, name int"), items)


@pytest.mark.parametrize("window, most", [(5, 4_000_000), (10, 4_000_000), (5, 60)])
def test_overlap_equals_brute_force(tables, window, most):
    table, docs, bench, items = tables
    want = slow(docs, items, window)
    rows = decontamination.contamination(table, bench, window, most=most).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n, hit, names = want[r.doc_id]
        assert (r.n_words, {k for h in r.hits for k in range(h["first"], h["after"])}, r.items) == (n, hit, names)


def test_long_items_and_chunks_lose_no_window(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASSAGE", 7)
    monkeypatch.setattr(decontamination, "CHUNK", 5)
    text = " ".join(f"w{k}" for k in range(100))
    pieces = [(p.name, bytes(p.words)) for p in decontamination.passages(
        spark.createDataFrame([("a", text)], "item_id string, text string"), 4, "item_id", "text").collect()]
    assert len(pieces) == 14
    found = decontamination.Benchmark(pieces, 4).find(decontamination.Words([b"", text.encode(), b"w1 w2 w3"]))
    assert decontamination.merged(found[0][1]) == [(0, 100)] and found[1] == {1: {"a"}}


def test_removal_leaves_other_text_as_it_is(spark, tables):
    # Made up for this test.
    item = "which river runs past the old mill in the evening"
    docs = [(1, "Q: Which river runs PAST the old mill, in the evening? A: none."), (2, "Nothing, here."), (3, None)]
    table = spark.createDataFrame([(*d, "k") for d in docs], "doc_id long, text string, row string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    rows = decontamination.decontaminate(table, bench)
    assert rows.columns == table.columns
    assert {r.doc_id: r.text for r in rows.collect()} == {1: "Q: ? A: none.", 2: "Nothing, here.", 3: None}
    assert {r.doc_id for r in decontamination.decontaminate(table, bench, whole=True).collect()} == {2, 3}
    assert decontamination.decontaminate(table, bench.where("false")).count() == 3
    assert decontamination.decontaminate(table.where("false"), bench).count() == 0
