"""Quality scores from random-indexing word vectors and a small network.

Every token has a fixed sparse random vector.  A word's vector is the sum of
the random vectors of its neighbours over the whole corpus; words share a fixed
number of slots by hash, so the table does not grow with the data.  A document
is the pool of its words' vectors and of the products of adjacent ones, which
show repetition.  A two-layer network scores it, and a temperature fitted on
samples it was not trained on makes its scores probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import map_texts
from touchline.llm.learning import Adam, labelled_sample, remainder, sum_over_texts

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
SLOTS, DIMS, WINDOW = 1 << 13, 32, 2


class Slots:
    """Slot numbers of a text's tokens; the last slot is for texts without any."""

    def __init__(self, limit: int = 300_000):
        self.known: dict[str, int] = {}
        self.limit = limit

    def of(self, text: str) -> np.ndarray:
        words = TOKEN.findall(text)
        known = self.known
        if len(known) > self.limit:
            known.clear()
        for w in set(words).difference(known):
            known[w] = zlib.crc32(w.lower().encode("utf-8", "replace")) % (SLOTS - 1)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words)) if words else np.array([SLOTS - 1])


def random_index() -> tuple[np.ndarray, np.ndarray]:
    """Two places in a vector and their signs for every slot: the sparse random vectors."""
    rng = np.random.default_rng(1)
    return rng.integers(0, DIMS, (SLOTS, 2)), rng.choice([-1, 1], (SLOTS, 2))


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """One vector of unit length for each slot, from the neighbours of its words in all texts."""
    place, sign = random_index()

    def count(batches: Iterable[list]) -> np.ndarray:
        slots, total = Slots(), np.zeros(SLOTS * DIMS)
        for texts, in batches:
            rows = [slots.of(t) for t in texts if t]
            if not rows:
                continue
            gap = np.full(WINDOW, -1)
            line = np.concatenate([x for r in rows for x in (r, gap)])
            for apart in range(1, WINDOW + 1):
                a, b = line[:-apart], line[apart:]
                both = (a >= 0) & (b >= 0)
                for word, near in ((a[both], b[both]), (b[both], a[both])):
                    for k in (0, 1):
                        total += np.bincount(word * DIMS + place[near, k], sign[near, k], SLOTS * DIMS)
        return total

    sums = sum_over_texts(docs.select(F.col(f"`{text_col}`")), count, SLOTS * DIMS).reshape(SLOTS, DIMS).astype(float)
    sums -= sums.mean(0) * (np.abs(sums).sum(1, keepdims=True) / max(np.abs(sums).sum() / SLOTS, 1))
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(slots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A document's vector: the mean of its words' vectors, of adjacent products, and its length."""
    total, near = np.zeros(DIMS), np.zeros(DIMS)
    same = 0
    for i in range(0, len(slots), 8192):
        v = vectors[slots[i:i + 8193]]
        total += v[:8192].sum(0)
        near += (v[:-1] * v[1:]).sum(0)
        same += int((slots[i:i + 8192][:len(v) - 1] == slots[i + 1:i + 8193]).sum())
    pairs = max(len(slots) - 1, 1)
    return np.concatenate([total / len(slots), near / pairs, [same / pairs, np.log1p(len(slots)) / 10]])


@dataclass
class Network:
    """Two layers with a calibrated output; inputs are standardised."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.centre) / self.spread @ w1 + b1, 0) @ w2 + b2[0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 0.01) -> Network:
    """Train on four fifths of the rows and set the temperature on the rest."""
    rng = np.random.default_rng(0)
    order = rng.permutation(len(x))
    cut = max(len(x) // 5, 1)
    rest, own = order[:cut], order[cut:] if len(x) > 1 else order
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, (1 / hidden) ** 0.5, hidden), np.zeros(1)]
    net = Network(x[own].mean(0), x[own].std(0) + 1e-6, layers)
    adam = Adam(layers, rate)
    z = (x - net.centre) / net.spread
    for epoch in range(epochs):
        adam.rate = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(own), len(own) // 256 + 1):
            w1, _, w2, b2 = layers
            h = np.maximum(z[rows] @ w1 + layers[1], 0)
            wrong = (1 / (1 + np.exp(-np.clip(h @ w2 + b2[0], -500, 500))) - y[rows]) / len(rows)
            back = np.outer(wrong, w2) * (h > 0)
            adam.step([z[rows].T @ back + 1e-4 * w1, back.sum(0), h.T @ wrong + 1e-4 * w2, wrong.sum(keepdims=True)])
    logits = net.logits(x[rest])
    temperatures = np.geomspace(0.3, 10, 60)
    loss = [np.logaddexp(0, np.where(y[rest] == 1, -1, 1) * logits / t).mean() for t in temperatures]
    net.temperature = float(temperatures[int(np.argmin(loss))])
    return net


def score(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 3, held_out: int = 1,
          threshold: float = 0.5, most_labels: int = 20_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` for every text.

    Word vectors come from all texts.  Labels are learned from at most
    ``most_labels`` documents outside the held-out fold; without any, every
    score is one half.  Null and empty texts are scored like a text of one
    unknown word.  Repeated rows come out as they went in, other columns are
    ignored, and a null id is never held out.
    """
    vectors = word_vectors(docs)
    sample = labelled_sample(docs, labels, label, remainder("doc_id", folds) == held_out, most_labels)

    def pool(_: pa.Array, texts: list[str]) -> dict:
        slots = Slots()
        return {"x": [pooled(slots.of(t), vectors).tolist() for t in texts]}

    rows = map_texts(sample, pool, "x array<double>", "label").collect()
    net = fit(np.array([r.x for r in rows]), np.array([r.label for r in rows])) if rows else None
    cache = {}

    def run(_: pa.Array, texts: list[str]) -> dict:
        slots = cache.setdefault("slots", Slots())
        if net is None:
            return {"score": [0.5] * len(texts)}
        return {"score": net.probabilities(np.array([pooled(slots.of(t), vectors) for t in texts]))}

    found = map_texts(docs, run, "score double")
    return found.select("doc_id", F.coalesce(remainder("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
                        "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
