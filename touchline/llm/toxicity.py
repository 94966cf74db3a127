"""Toxicity scores for text that may be disguised.

Disguised words are read as the output of a noisy channel: letters written as
digits or signs, repeated, or set apart.  A lattice of what each character may
stand for is decoded by Viterbi under a character model counted over the whole
corpus, and the restored words are scored by the word beginnings that labelled
documents show to matter.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import keep_texts, map_texts
from touchline.llm.learning import Adam, labelled_sample, remainder, sum_over_texts

# Letters that digits and signs are often written for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou"}
SIGNS = re.escape("".join(STANDS_FOR))
# Single letters and signs set apart, and what stands between them.
SPACED = re.compile(rf"(?<![^\W_])(?=.[\s.\-_*])(?:[^\W_]|[{SIGNS}])"
                    rf"(?:[\s.\-_*]{{1,3}}(?:[^\W_]|[{SIGNS}])){{2,}}(?![^\W_])")
BETWEEN = re.compile(r"[\s.\-_]+|(?<=[^\W_])\*(?=[^\W_])")
# A run of letters and the signs within it.
WORD = re.compile(rf"[^\W_](?:[\w{SIGNS}]*[\w@$!€])?|[@$!€][\w{SIGNS}]*[^\W\d_]")
PLAIN = re.compile(r"[^\W\d_]+")
REPEATED = re.compile(r"(.)\1\1")
DOUBLED = re.compile(r"(.)\1+")
LETTERS = 64  # characters of the model: a to z, the edge of a word, others by hash


def symbol(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 0 if c == "^" else 27 + ord(c) % 37


def letter_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each letter follows each two others, over all plain words of all texts."""
    def count(batches: Iterable[list]) -> np.ndarray:
        total = np.zeros(LETTERS ** 3, np.int64)
        symbols = np.full(0x110000, -1, np.int8)  # by code point, filled in as they occur; 0 between words
        for texts, in batches:
            text = "\n\n" + "\n".join(t for t in texts if t).lower() + "\n"
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
            for i in range(0, len(codes) - 2, 1 << 20):
                part = codes[i:i + (1 << 20) + 2]
                for c in np.unique(part[symbols[part] < 0]).tolist():
                    symbols[c] = symbol(chr(c)) if PLAIN.match(chr(c)) else 0
                s = symbols[part].astype(np.int32)
                first, second, third = s[:-2], s[1:-1], s[2:]
                inside = (second != 0) | (third != 0)
                at = (np.where(second != 0, first, 0) * LETTERS + second) * LETTERS + third
                total += np.bincount(at[inside], minlength=LETTERS ** 3)
        return total

    return sum_over_texts(docs.select(F.col(f"`{text_col}`")), count, LETTERS ** 3)


class Channel:
    """Restores disguised words under the character model."""

    def __init__(self, counts: np.ndarray):
        c = counts.reshape(LETTERS, LETTERS, LETTERS).astype(float)
        pairs = c.sum(0)
        back = (pairs + 0.5) / (pairs.sum(1, keepdims=True) + 0.5 * LETTERS)
        self.log = np.log((c + 5 * back) / (c.sum(2, keepdims=True) + 5)).astype(np.float32)

    def restore(self, word: str) -> str:
        """The likeliest plain word: Viterbi over what each character may stand for.

        A blank stands for nothing or for the edge of a word, which stays a blank.
        Among letters set apart by blanks, a sign that may be a letter is one.
        """
        apart = " " in word
        ways = {(0, 0): (0.0, "")}  # by the last two letters: the cost so far and the word
        log = self.log
        for c in word:
            if c == " ":
                edges = [(cost + float(log[a, b, 0]), done + c) for (a, b), (cost, done) in ways.items() if b]
                if edges:
                    ways[0, 0] = max([*edges, *filter(None, [ways.get((0, 0))])])
                continue
            options = [(x, -1.0) for x in STANDS_FOR.get(c, "")] or [(c, 0.0)]
            new: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, done) in ways.items():
                steps = [((b, s := symbol(x)), cost + float(log[a, b, s]) + p, done + x) for x, p in options if x.isalpha()]
                if done and any(x == done[-1] for x, _ in options):  # the letter before, drawn out
                    steps.append(((a, b), cost - 2.0, done))
                if not c.isalpha() and not (apart and c in STANDS_FOR):  # a mark between letters
                    steps.append(((a, b), cost - (4.0 if c in STANDS_FOR else 0.5), done))
                for key, value, text in steps:
                    if key not in new or value > new[key][0]:
                        new[key] = value, text
            ways = new or ways
        return max((cost + float(log[a, b, 0]), done) for (a, b), (cost, done) in ways.items())[1]

    def plain(self, word: str) -> str:
        """The word itself where nothing in it looks disguised, else what it stands for."""
        return word if word.isalpha() and not REPEATED.search(word) or word.isdecimal() else self.restore(word)

    def readings(self, word: str) -> set[str]:
        """What a word may stand for: its plain form, and the same with every letter written once."""
        plain = self.plain(word)
        return {plain, DOUBLED.sub(r"\1", plain)}

    def set_apart(self, run: str) -> set[str]:
        """What single letters and signs set apart may stand for.

        These are the words of the likeliest reading and, as any blank may be
        the edge of a word, all of three to six letters in a row.  Longer words
        are known by these beginnings.
        """
        if not PLAIN.search(run):
            return set()
        likeliest = self.restore(BETWEEN.sub(" ", run))
        joined = likeliest.replace(" ", "")
        return set(likeliest.split()).union(
            line[i:i + n] for line in {joined, DOUBLED.sub(r"\1", joined)} for n in range(3, 7)
            for i in range(len(line) - n + 1))


class WordFeatures(dict):
    """What ``make`` returns for all readings of a piece of text without white space, remembered by piece.

    Letters set apart are one piece; their key begins with a space.
    """

    def __init__(self, channel: Channel, make: Callable[[str], Iterable[int]], most: int = 400_000):
        super().__init__()
        self.channel, self.make, self.most = channel, make, most

    def __missing__(self, piece: str) -> tuple[int, ...]:
        words = (self.channel.set_apart(piece[1:]) if piece[0] == " "
                 else chain.from_iterable(map(self.channel.readings, WORD.findall(piece))))
        found = self[piece] = tuple(chain.from_iterable(map(self.make, words)))
        return found

    def of(self, text: str) -> set[int]:
        """The features of all words of a text."""
        if len(self) > self.most:
            self.clear()
        text = text.lower()
        pieces = set(text.split()).union([" " + w for w in SPACED.findall(text)])
        return set(chain.from_iterable(map(self.__getitem__, pieces)))


CELLS = 1 << 17


def beginnings(word: str) -> list[int]:
    """Hashes of a word and of its first four to six letters."""
    data = word.encode("utf-8", "replace")
    return [zlib.crc32(data, 1) % CELLS, *{zlib.crc32(word[:n].encode("utf-8", "replace")) % CELLS for n in (4, 5, 6)}]


def telling(channel: Channel, sample: DataFrame, most: int = 3000) -> dict[int, int]:
    """Word beginnings that tell toxic documents from others best, numbered from 0."""
    def count(batches: Iterable[list]) -> np.ndarray:
        total = np.zeros(2 * CELLS + 2, np.int64)
        features = WordFeatures(channel, beginnings)
        for texts, labels in batches:
            for text, label in zip(texts, labels):
                cells = features.of(text or "")
                total[np.fromiter(cells, np.int64, len(cells)) * 2 + label] += 1
                total[2 * CELLS + label] += 1
        return total

    sums = sum_over_texts(sample.select("text", "label"), count, 2 * CELLS + 2)
    clean, toxic = sums[:-2].reshape(-1, 2).T
    odds = np.log((toxic + 0.1) / (sums[-1] + 1)) - np.log((clean + 0.5) / (sums[-2] + 1))
    worth = np.where(toxic >= 3, odds * np.sqrt(toxic), 0)
    best = np.argsort(-worth, kind="stable")[:most]
    return {int(c): i for i, c in enumerate(best[worth[best] > 0])}


def fit(rows: list[tuple[list[int], int]], size: int, epochs: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on which features a document has."""
    lengths = [len(r) for r, _ in rows]
    doc = np.repeat(np.arange(len(rows)), lengths)
    at = np.fromiter((f for r, _ in rows for f in r), np.int64, sum(lengths))
    y = np.array([label for _, label in rows], float)
    w, b = np.zeros(size), np.array([-3.0])
    adam = Adam([w, b], 0.1)
    for _ in range(epochs):
        wrong = (1 / (1 + np.exp(-np.clip(np.bincount(doc, w[at], len(rows)) + b[0], -500, 500))) - y) / len(rows)
        adam.step([np.bincount(at, wrong[doc], size) + 1e-5 * w, wrong.sum(keepdims=True)])
    return w, float(b[0])


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 4, held_out: int = 2,
          most_labels: int = 20_000) -> Callable[[list[str]], np.ndarray]:
    """A function that scores texts from 0 to 1, higher where label 1 is likelier.

    The character model is counted over all texts.  Labels are learned from at
    most ``most_labels`` documents outside the held-out fold; without any, every
    score is 0.
    """
    channel = Channel(letter_counts(docs))
    sample = labelled_sample(docs, labels, label, remainder("doc_id", folds) == held_out, most_labels)
    place = telling(channel, sample)
    features = WordFeatures(channel, lambda w: [place[c] for c in beginnings(w) if c in place])

    def collect(_: pa.Array, texts: list[str]) -> dict:
        return {"features": [sorted(features.of(t)) for t in texts]}

    rows = [(r.features, r.label) for r in map_texts(sample, collect, "features array<int>", "label").collect()]
    w, b = fit(rows, max(len(place), 1)) if rows else (np.zeros(1), -np.inf)

    def scores(texts: list[str]) -> np.ndarray:
        logits = np.array([b + w[f].sum() if (f := sorted(features.of(t))) else b for t in texts])
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))

    return scores


def score(docs: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 4, held_out: int = 2,
          threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on) for every whole text.

    Null and empty texts are scored as texts without words.  Repeated rows come
    out as they went in, other columns are ignored, and a null id is never held
    out.
    """
    scores = learn(docs, labels, label, folds, held_out)
    found = map_texts(docs, lambda _, texts: {"score": scores(texts)}, "score double")
    return found.select("doc_id", F.coalesce(remainder("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
                        "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    scores = learn(docs, labels)
    return keep_texts(docs, lambda texts: scores(texts) < threshold)
