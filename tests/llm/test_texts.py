"""Text operators against public libraries, brute force and held-out accuracy, on small invented tables."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from touchline.llm import (
    byte_bpe, components, exact_dedup, language, packing, quality, simhash, suffix_array, suffix_dedup,
    token_files, top_k, toxicity,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not os.path.isdir(TOKENIZERS), reason="TOKENIZER_DIR is not set")

COMMON = "a river ran past the old mill and the children watched it turn in the evening light "
# Made up for these tests: odd, repeated, empty and missing texts under clashing column names.
TEXTS = [
    None, "", " \n\t ", "One two three.", "one  two\nthree.", "One two three.", COMMON * 9, COMMON * 9 + "end",
    "start " + COMMON * 7, "x" * 1500, "é日本😀 <|endoftext|> it's 3,141\x1c\x85 　\n\n b", "word " * 3000,
]
COLUMNS = "doc_id long, text string, n_tokens string, row string, key string, id string, bits string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "r", None, "i", "b") for i, t in enumerate(TEXTS)], COLUMNS)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


@needs_tokenizers
def test_byte_bpe_equals_the_public_library(docs, none):
    import tiktoken

    path = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    encoded = byte_bpe.encode(docs, path)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert got == {i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in byte_bpe.decode(encoded, path).collect()} == {
        i: t or "" for i, t in enumerate(TEXTS)}
    assert byte_bpe.round_trip_digests(none, path).count() == 0


@needs_tokenizers
def test_transducer_emits_before_a_long_piece_ends():
    machine = byte_bpe.BpeTransducer(byte_bpe.load_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken"), hold=256)
    rng = random.Random(1)
    for alphabet in ("a", "ab", "the", "=-"):
        data = "".join(rng.choices(alphabet, k=3000)).encode()
        assert machine.encode(data) == [machine.ranks[t] for t in machine.merge(data)]


@needs_tokenizers
def test_packing_places_every_token_once(docs, none):
    size = 64
    rows = packing.pack_documents(docs, f"{TOKENIZERS}/byte_bpe_50k.json", size).collect()
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    used, by_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        used[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for spans in used.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= size
    for i, t in enumerate(TEXTS):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == size for r in pieces[1:]) and sum(r.length for r in pieces) == len(ids)
        for r in pieces:
            part = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
            assert r.ids_crc32 == zlib.crc32(part)
    assert packing.pack_documents(none, f"{TOKENIZERS}/byte_bpe_50k.json").count() == 0


def test_plans_are_near_the_fewest_sequences():
    histogram = np.random.default_rng(0).integers(0, 400, 257)
    histogram[0] = 0
    slots, sequences = packing.plan(histogram, 256)
    tokens = int((histogram * np.arange(257)).sum())
    fewest = max(-(-tokens // 256), int(histogram[129:].sum()))  # no two pieces over half a sequence share one
    assert fewest <= sequences <= fewest * 1.015
    assert set(slots[:, 0]) == set(np.flatnonzero(histogram))


@needs_tokenizers
def test_token_files_read_back(spark, docs, none, tmp_path):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    token_files.write(docs, path, f"file://{tmp_path}/files")
    start = 0
    for r in sorted(token_files.read(spark, f"{tmp_path}/files").collect()):
        ids = [*library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert token_files.write(none, path, f"{tmp_path}/none") == 0
    assert token_files.read(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("block", [4, 8192])
def test_exact_duplicates_equal_brute_force(docs, none, block):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    short = docs.where("length(text) < 100 or text is null") if block == 4 else docs
    rows = exact_dedup.duplicates(short, block_chars=block).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {r.doc_id: want[r.doc_id] for r in rows}
    assert exact_dedup.duplicates(none).count() == 0


def test_dropping_duplicates_keeps_one_of_repeated_rows(docs):
    kept = exact_dedup.drop_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({re.sub("[\x20\x09-\x0d]", "", t or "") for t in TEXTS})


def test_suffix_arrays_equal_sorted_suffixes():
    rng = random.Random(0)
    for _ in range(800):
        s = rng.choices(range(rng.choice([1, 2, 3, 9])), k=rng.randint(0, 40))
        s = (s * 5)[:70] if rng.random() < 0.3 else s
        assert suffix_array.suffix_array(np.array(s, int)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


@pytest.mark.parametrize("length", [48, 400])
def test_repeats_equal_brute_force(spark, docs, none, length):
    rng = random.Random(length)
    texts = list(TEXTS)
    for _ in range(25):  # copies with a changed letter somewhere
        t = list(COMMON * 6 + "".join(rng.choices("abcdefgh ", k=300)))
        for _ in range(rng.randint(0, 2)):
            t[rng.randrange(len(t))] = "#"
        texts.append("".join(t)[rng.randint(0, 50):])
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = suffix_dedup.repeats(table, length).collect()
    assert len(rows) == len(texts)
    for r in rows:
        d = data[r.row.doc_id]
        out = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                out[i:i + length] = True
        assert bytes(r.kept) == np.frombuffer(d, np.uint8)[~out].tobytes()
        assert (r.n_removed, r.n_spans) == (out.sum(), (np.diff(out, prepend=False) & out).sum())
    assert suffix_dedup.drop_repeats(docs, length).columns == docs.columns
    assert suffix_dedup.repeats(none).count() == 0


@pytest.mark.parametrize("size", [230, 900])
def test_a_passage_in_many_texts_is_compared_in_parts(spark, size):
    rng = random.Random(size)
    passage = "".join(rng.choices("abcdefgh ", k=size))
    # Made up for this test: one passage between texts of which some agree for a while.
    ends = ["".join(rng.choices("ijklmnop ", k=600)) for _ in range(4)]
    texts = [rng.choice(ends)[rng.randint(0, 500):] + passage + rng.choice(ends)[:rng.randint(0, 500)] for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    kept = {}
    for key, t in enumerate(texts):
        gone = {j for i in range(len(t) - 399) if seen[t[i:i + 400]] > 1 for j in range(i, i + 400)}
        kept[key] = "".join(c for j, c in enumerate(t) if j not in gone).encode()
    assert {r.row.doc_id: bytes(r.kept) for r in suffix_dedup.repeats(table, together=3).collect()} == kept


def test_texts_without_passages_take_one_python_step(docs):
    plan = suffix_dedup.drop_repeats(docs)._jdf.queryExecution().optimizedPlan()
    above = plan.toString().split("Join")[0]  # what follows once texts and their repeats are together
    assert above.count("MapInArrow") == 1


def test_simhash_groups_equal_brute_force(spark, docs, none):
    def slow(t):
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42)
                  for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: format(slow(t), "016x") for i, t in enumerate(TEXTS)}
    assert simhash.near_duplicates(none).count() == 0
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    bits = np.unique([c ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 3, dtype=np.uint64))
                      for c in centres for _ in range(12)])
    near = np.bitwise_count(bits[:, None] ^ bits) <= 4
    root = simhash.local_roots(len(bits), *np.nonzero(near))
    table = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    for long_list in (1024, 3):  # 3: nearly all posting lists are divided
        links = simhash.links(table, long_list=long_list)
        found = {r.node: r.root for r in components.connected_components(links).collect()}
        got = [found.get(int(b), int(b)) for b in bits.view(np.int64)]
        assert len(set(zip(got, root.tolist()))) == len(set(got)) == len(set(root.tolist()))


def test_dropping_near_duplicates_keeps_one_row_of_each_group(spark):
    rows = [(1, "a red boat"), (2, "a red boat"), (1, "the old mill"), (0, "the old mill"), (5, "one tree"),
            (5, "one tree"), (None, "no name"), (None, "no name"), (None, "a red boat")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert {tuple(r) for r in kept.collect()} == {(1, "a red boat"), (0, "the old mill"), (5, "one tree"), (None, "no name")}
    assert kept.count() == 4


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, (rng.normal(size=8) * 100 * rng.choice([1, 3])).astype(int).tolist()) for i in range(120)]
    rows += [(120, rows[0][1]), (121, None), (122, [1, None]), (123, [0] * 8), (124, [5, 5])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    want = []
    for q, v in rows[:10]:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in rows if w and None not in w and len(w) == 8 and i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, top_k.top_k(table, table.where("id < 10"), rows=16).collect())) == want
    assert top_k.top_k(table.where("false"), table.where("false")).count() == 0


def test_top_k_for_queries_that_are_not_searched(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-9, 9, 8).tolist()) for i in range(60)]
    asked = [(100 + i, (rng.integers(-9, 9, 8) * 1000).tolist()) for i in range(20)] + [(200, [1, 2, 3])]
    want = []
    for q, v in asked[:20]:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in rows)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    vectors, queries = (spark.createDataFrame(x, "id long, vector array<long>") for x in (rows, asked))
    assert sorted(map(tuple, top_k.top_k(vectors, queries, rows=16).collect())) == want


# Invented words: syllables of two made-up languages, and an invented insult.
def sentence(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(n))


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        lang = i % 2
        text = sentence(rng, (["tha", "ing", "ou", "er", "wh"], ["sch", "ung", "ein", "kei", "zu"])[lang], 40)
        toxic, good = i % 5 == 0, i % 3 > 0
        if toxic:
            text += " " + rng.choice(["you grumblor", "you gr0mblor", "you gruuumblor"]) + " there"
        rows.append((i, text if good else re.sub(r"(\w+)", r"\1 %%%", text), ("xa", "xb")[lang], int(toxic), int(good)))
    rows += [(1000, None, None, None, None), (1001, "", "xa", 0, 1), (1002, "12 34", None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    return table, {r[0]: r for r in rows[:400]}


@pytest.mark.parametrize("operator, column, least", [(toxicity, 3, 0.97), (quality, 4, 0.97)])
def test_scores_hold_on_documents_not_learned_from(learned, operator, column, least):
    table, truth = learned
    rows = operator.score(table.drop("toxic", "quality"), table.select("doc_id", "toxic", "quality")).collect()
    assert len(rows) == 403 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(held) > 60
    assert np.mean([r.predicted == truth[r.doc_id][column] for r in held]) >= least
    assert operator.score(table.where("false"), table.where("false")).count() == 0


def test_disguised_words_are_restored():
    words = Counter({"grumblor": 50, "there": 900, "evening": 400, "river": 300})
    counts = np.zeros((toxicity.LETTERS,) * 3)
    for w, n in words.items():
        s = [toxicity.symbol(c) for c in f"^^{w}^"]
        for a, b, c in zip(s, s[1:], s[2:]):
            counts[a, b, c] += n
    channel = toxicity.Channel(counts.ravel())
    for written in ("grumbl0r", "gruuumblor", "g r u m b l o r", "gru.mblor"):
        assert channel.restore(written) == "grumblor"


def test_insults_set_apart_or_doubled_are_found(spark, learned):
    # Made up for this test: sentences whose only insult is disguised.
    disguised = ["you are a m o r o n", "$ t u p i d", "you i d ! o t", "moorron", "a m.o.r.o.n", "s\nt\nu\np\n1\nd"]
    rng = random.Random(2)
    rows = [(i, re.sub("gr.*mblor", lambda _: rng.choice(["moron", "stupid", "idiot"]), r[1]), r[3])
            for i, r in learned[1].items()]
    rows += [(2000 + i, text, None) for i, text in enumerate([*disguised, "a b c d e f", "* * * * *", "1 2 3 4"])]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score(table.drop("toxic"), table.drop("text")).collect()}
    assert [found[i] for i in range(2000, 2009)] == [1] * 6 + [0] * 3


def test_languages_hold_on_documents_not_learned_from(learned):
    table, truth = learned
    rows = {r.doc_id: r for r in language.identify(table).collect()}
    held = [r for r in rows.values() if r.held_out and r.doc_id in truth]
    assert len(held) > 60 and np.mean([r.lang_pred == truth[r.doc_id][2] for r in held]) >= 0.97
    assert {rows[i].lang_pred for i in (1000, 1001, 1002)} == {"und"}
    assert language.identify(table.where("false")).count() == 0


def test_number_signs_are_no_letters(spark, learned):
    odd = spark.createDataFrame([(2000 + i, t, None) for i, t in enumerate(["½ ²", "Ⅷ ①", "٣ 3", "_", "½a", "一"])],
                                "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(learned[0].select(odd.columns).union(odd)).collect()}
    assert {i for i in range(2000, 2006) if found[i] == "und"} == {2000, 2001, 2002, 2003}


def test_all_letters_of_text_without_blanks_count():
    def weights(word):
        cells, _ = language.features([word])
        return Counter(cells.tolist())

    same = "ab" * 20
    assert weights(same + "schung") != weights(same + "thaing")
    assert sum(weights("ab" * 500).values()) == 1004


def test_words_of_mixed_text_are_labelled_by_forward_backward():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(150, 3)), rng.normal(size=(3, 3))
    found, moved = language.forward_backward(scores, np.array([1, 140, 150]), moves)
    e, t = np.exp(scores[1:140]), np.exp(moves)
    a, b = [np.ones(3) @ t * e[0]], [np.ones(3)]
    for x in e[1:]:
        a.append((y := a[-1] @ t * x) / y.sum())
    for x in e[:0:-1]:
        b.append((y := t @ (x * b[-1])) / y.sum())
    p = np.array(a) * np.array(b[::-1])
    assert np.allclose(found[1:140], p / p.sum(1, keepdims=True))
    assert moved.sum() == pytest.approx(150)
