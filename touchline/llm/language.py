"""Language identification by a linear-chain conditional random field.

Every word of a text gets a language, so that text which switches between
languages is followed word by word.  A word's features are its beginnings and
endings, its letter trigrams, and how often each language uses it in the whole
corpus; learned transitions tie neighbours together.  Forward-backward gives
each word's probabilities, and a document takes the language with the most.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.batches import map_texts
from touchline.llm.learning import Adam, remainder, sum_over_texts

WORD = re.compile(r"[^\W\d_]+")  # letters, but number signs such as ½ and Ⅷ too
CELLS, LEXICON = 1 << 16, 1 << 15
STEPS = 64  # words that are followed one by one; blocks of them run side by side


def words_of(text: str) -> list[str]:
    """The runs of letters of a text, in lower case."""
    found = WORD.findall(text.lower())
    if not found or "".join(found).isalpha():
        return found
    return [part for w in found for part in "".join(c if c.isalpha() else " " for c in w).split()]


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the words' trigrams, beginnings and endings, and the number of the word that each belongs to."""
    edged = [f"^{w}$" for w in words]
    letters = np.frombuffer("".join(edged).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, edged), np.int64, len(edged))
    ends = np.cumsum(sizes)
    of = np.arange(len(words))

    def cells(at: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        h = np.full(len(at), n, np.uint64)
        for i in range(n):
            h = (h ^ letters[np.minimum(at + i, ends[owner] - 1)]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(32)
        return (h % np.uint64(CELLS)).astype(np.int64)

    inner = np.repeat(of, sizes - 2)
    trigrams = np.arange(len(inner)) + 2 * inner
    starts = ends - sizes
    return (np.concatenate([cells(trigrams, inner, 3), *(
        cells(at, of, n) for n in (2, 4) for at in (starts, np.maximum(starts, ends - n)))]),
        np.concatenate([inner, of, of, of, of]))


def lexicon(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """Log of how much each language uses a word, against all of them, by the word's cell."""
    number = {x: i for i, x in enumerate(languages)}
    size = LEXICON * len(languages)

    def count(batches: Iterable[list]) -> np.ndarray:
        total, cell = np.zeros(size, np.int64), {}
        for texts, langs in batches:
            for text, lang in zip(texts, langs):
                words = words_of(text or "")
                for w in set(words).difference(cell):
                    cell[w] = zlib.crc32(w.encode("utf-8", "replace")) % LEXICON
                at = np.fromiter(map(cell.__getitem__, words), np.int64, len(words))
                np.add.at(total, at * len(number) + number[lang], 1)
            if len(cell) > 300_000:
                cell.clear()
        return total

    counts = sum_over_texts(docs.select("text", "lang"), count, size).reshape(LEXICON, -1).astype(float)
    use = np.log((counts + 0.1) / (counts.sum(0) + 1))
    return np.clip(use - use.mean(1, keepdims=True), -4, 4)


def forward_backward(scores: np.ndarray, ends: np.ndarray, moves: np.ndarray,
                     learning: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities, and when ``learning`` the expected moves between languages.

    ``scores`` holds a row of weights per word, ``ends`` where each text ends,
    ``moves`` the weights of transitions.  Texts are laid out in blocks; what a
    block does to the probabilities before it is a small matrix, so only
    blocks, not words, follow one another.
    """
    starts = np.append(0, ends[:-1])
    blocks = -(-(ends - starts) // STEPS)
    first = np.append(0, np.cumsum(blocks))
    n, size = int(first[-1]), scores.shape[1]
    text = np.repeat(np.arange(len(ends)), ends - starts)
    nth = np.arange(len(scores)) - starts[text]
    place = nth % STEPS * n + nth // STEPS + first[:-1][text]
    e = np.ones((STEPS * n, size))
    e[place] = np.exp(scores - scores.max(1, keepdims=True)) + 1e-12
    real = np.zeros((STEPS * n, 1), bool)
    real[place] = True
    e, real = e.reshape(STEPS, n, size), real.reshape(STEPS, n, 1)
    t = np.exp(moves)
    whole = np.broadcast_to(np.eye(size), (n, size, size)).copy()
    for k in range(STEPS):
        new = (whole.reshape(-1, size) @ t).reshape(n, size, size) * e[k][:, None, :]
        whole = np.where(real[k][:, None], new, whole)
        if k % 8 == 7:
            whole /= whole.max((1, 2), keepdims=True)
    before, after = np.ones((n, size)), np.ones((n, size))
    for k in range(1, int(blocks.max(initial=0))):
        at = first[:-1][blocks > k] + k
        before[at] = np.einsum("ni,nij->nj", before[at - 1], whole[at - 1])
        before[at] /= before[at].sum(1, keepdims=True)
        at = first[1:][blocks > k] - 1 - k
        after[at] = np.einsum("nij,nj->ni", whole[at + 1], after[at + 1])
        after[at] /= after[at].sum(1, keepdims=True)
    a = np.empty((STEPS + 1, n, size))
    a[0] = before
    one = np.ones((size, 1))  # sums rows faster than sum() does
    for k in range(STEPS):
        new = a[k] @ t * e[k]
        a[k + 1] = np.where(real[k], new / (new @ one), a[k])
    found, moved, b = np.empty((STEPS, n, size)), np.zeros((size, size)), after
    for k in range(STEPS - 1, -1, -1):
        p = a[k + 1] * b
        found[k] = p / (p @ one)
        ahead = e[k] * b
        if learning:
            on = real[k, :, 0]
            pair = a[k, on][:, :, None] * t * ahead[on][:, None, :]
            moved += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        new = ahead @ t.T
        b = np.where(real[k], new / (new @ one), b)
    return found.reshape(-1, size)[place], moved


class Tagger:
    """The fitted field: weights of features, of the lexicon, and of transitions."""

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages, self.table = languages, table
        n = len(languages)
        self.weights = [np.zeros((CELLS, n)), np.ones(1), np.eye(n)]
        self.known: dict[str, int] = {}
        self.rows = np.zeros((0, n), np.float32)  # by number of a known word: its weights

    def use(self, word: str) -> np.ndarray:
        return self.table[zlib.crc32(word.encode("utf-8", "replace")) % LEXICON]

    def fit(self, texts: list[tuple[str, int]], epochs: int = 4, chain: int = 3) -> Tagger:
        """Learn from texts of one language each, joined in chains so that switches occur."""
        rng = np.random.default_rng(0)
        adam = Adam(self.weights, 0.02)
        size = len(self.languages)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), 8 * chain):
                rows = [(words_of(texts[j][0]), texts[j][1]) for j in order[i:i + 8 * chain]]
                rows = [r for r in rows if r[0]]
                if not rows:
                    continue
                words = [w for r, _ in rows for w in r]
                truth = np.repeat([y for _, y in rows], [len(r) for r, _ in rows])
                ends = np.cumsum([len(r) for r, _ in rows])
                ends = np.unique(np.append(ends[chain - 1::chain], ends[-1]))
                flat, of = features(words)
                use = np.array([self.use(w) for w in words])
                w, scale, moves = self.weights
                scores = np.stack([np.bincount(of, w[flat, y], len(words)) for y in range(size)], 1) + scale * use
                found, moved = forward_backward(scores, ends, moves)
                found[np.arange(len(words)), truth] -= 1
                inner = np.ones(len(words), bool)
                inner[np.append(0, ends[:-1])] = False
                seen = np.bincount((truth[:-1] * size + truth[1:])[inner[1:]], minlength=size * size)
                slope = np.stack([np.bincount(flat, found[of, y], CELLS) for y in range(size)], 1)
                n = len(words)
                adam.step([slope / n + 1e-7 * w, np.array([(found * use).sum() / n]),
                           (moved - seen.reshape(size, size)) / n + 1e-4 * moves])
        self.weights[0] = self.weights[0].astype(np.float32)
        return self

    def label(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text and its share of the words' probabilities; ``und`` without letters."""
        rows = [words_of(t) for t in texts]
        if len(self.known) > 200_000:
            self.known, self.rows = {}, self.rows[:0]
        new = list(set().union(*rows).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            cells, of = features(new)
            weights = np.stack([np.bincount(of, w[cells], len(new)) for w in self.weights[0].T], 1)
            lexicon_cells = [zlib.crc32(w.encode("utf-8", "replace")) % LEXICON for w in new]
            weights = weights + self.weights[1] * self.table[lexicon_cells]
            self.rows = np.concatenate([self.rows, weights.astype(np.float32)])
        full = [i for i, r in enumerate(rows) if r]
        names, shares = ["und"] * len(texts), [0.0] * len(texts)
        if full:
            at = np.fromiter((self.known[w] for i in full for w in rows[i]), np.int64)
            ends = np.cumsum([len(rows[i]) for i in full])
            found, _ = forward_backward(self.rows[at], ends, self.weights[2], learning=False)
            share = np.add.reduceat(found, np.append(0, ends[:-1])) / np.diff(ends, prepend=0)[:, None]
            for i, s in zip(full, share):
                names[i], shares[i] = self.languages[int(s.argmax())], float(min(1, s.max()))
        return names, shares


def identify(docs: DataFrame, folds: int = 3, held_out: int = 1, per_language: int = 300) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Languages are those of documents outside the held-out fold.  The lexicon
    counts all their texts; the field is fitted on at most ``per_language`` of
    them for each language.  A null text, one without letters, or any text when
    no language is known, is ``und`` with score 0.  Repeated rows come out as
    they went in, other columns are ignored, and a null id is never held out.
    """
    away = F.coalesce(remainder("doc_id", folds) == held_out, F.lit(False))
    learned = docs.where(~away & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = dict(learned.groupBy("lang").count().collect())  # one row for each language
    languages = sorted(counts)
    if languages:
        by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
        # About four times as many as wanted reach the ranking, however common a language is.
        share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 4 * per_language / n))))
        few = learned.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
        ids = (few.select("doc_id", "lang").withColumn("nth", F.row_number().over(by_hash))
               .where(F.col("nth") <= per_language).select(F.col("doc_id").alias("sampled")))
        sample = learned.join(F.broadcast(ids), F.col("doc_id") == F.col("sampled")).select("text", "lang").collect()
        tagger = Tagger(languages, lexicon(learned, languages)).fit(
            sorted((r.text, languages.index(r.lang)) for r in sample))
    else:
        tagger = Tagger(["und"], np.zeros((LEXICON, 1)))

    def run(_: pa.Array, texts: list[str]) -> dict:
        names, shares = tagger.label(texts)
        return {"lang_pred": names, "score": shares if languages else [0.0] * len(texts)}

    return map_texts(docs, run, "lang_pred string, score double").select(
        "doc_id", away.alias("held_out"), "lang_pred", "score")
