"""Byte-level BPE encoding and decoding with a lazily determinised transducer.

BPE merges are compiled into a finite-state transducer that reads bytes and
writes token ids.  Its states are sets of vocabulary prefixes that end at the
byte just read; they are determinised when a text first needs them, and each
lists the tokens that end there.  Which of them ends the encoding read so far
depends on the token before it alone, so one backward pointer a byte is enough.
Tokens are written as soon as every open prefix agrees on them, which is never
later than one longest token plus ``hold`` bytes.

Decoding is incremental too: ids become bytes, and a UTF-8 state machine holds
back an unfinished character until its last byte has come.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from touchline.llm.batches import map_texts
from touchline.llm.words import SPACE, WordCache

# The split pattern that goes with byte-level rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^_SPACE_\p{L}\p{N}]+"
                 r"|[_SPACE_]+(?![^_SPACE_])|[_SPACE_]+").replace("_SPACE_", SPACE)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file: a base64 token and its rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class BpeTransducer:
    """Bytes of one pre-split piece in, token ids out."""

    def __init__(self, ranks: dict[bytes, int], hold: int = 1024, max_pairs: int = 1_000_000):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.prefixes = {t[:n] for t in ranks for n in range(1, len(t) + 1)}
        self.hold = hold
        self.may_follow: dict[int, bool] = {}
        self.max_pairs = max_pairs
        # State: (moves by byte, ((length, id) of tokens ending here, longest first), longest prefix)
        self.start: tuple[dict, tuple, bytes] = ({}, (), b"")
        self.states = {b"": self.start}

    def merge(self, data: bytes) -> list[bytes]:
        """The merges by definition: the lowest-ranked adjacent pair first, the left one if tied."""
        parts = [data[i:i + 1] for i in range(len(data))]
        rank = self.ranks.get
        ranks = [rank(data[i:i + 2], 1 << 62) for i in range(len(data) - 1)]
        while ranks:
            best = min(ranks)
            if best == 1 << 62:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], 1 << 62)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], 1 << 62)
        return parts

    def _move(self, state: tuple, byte: int) -> tuple:
        """Determinise one move: the longest prefix that still goes on names the new state."""
        grown = state[2] + bytes((byte,))
        while grown not in self.prefixes:
            grown = grown[1:]
        found = self.states.get(grown)
        if found is None:
            ends = [(n, self.ranks[t]) for n in range(len(grown), 0, -1)
                    if (t := grown[len(grown) - n:]) in self.ranks and self.merge(t) == [t]]
            found = self.states[grown] = ({}, tuple(ends), grown)
        state[0][byte] = found
        return found

    def _learn(self, before: int, token: int) -> bool:
        """Whether the merges leave these two tokens side by side."""
        if len(self.may_follow) >= self.max_pairs:
            self.may_follow.clear()
        a, b = self.tokens[before], self.tokens[token]
        ok = self.may_follow[before << 24 | token] = self.merge(a + b) == [a, b]
        return ok

    def encode(self, piece: bytes) -> list[int]:
        state, may_follow = self.start, self.may_follow
        last, size, out = [-1], [0], []  # by byte: the token that ends there, and its length
        at = 0
        for byte in piece:
            state = state[0].get(byte) or self._move(state, byte)
            at += 1
            for length, token in state[1]:
                before = last[at - length]
                if before < 0:
                    if length == at:
                        break
                    continue
                ok = may_follow.get(before << 24 | token)
                if ok or ok is None and self._learn(before, token):
                    break
            last.append(token)
            size.append(length)
            if at >= self.hold + len(state[2]) and len(state[2]) < self.hold:
                kept = self._agreed(size, at, len(state[2]))
                if kept:
                    out += self._written(last, size, kept)
                    last, size, at = last[kept:], size[kept:], at - kept
        return out + self._written(last, size, at)

    @staticmethod
    def _agreed(size: list[int], at: int, open_bytes: int) -> int:
        """The last token end that the encodings of all open prefixes share."""
        ends = set(range(at - open_bytes, at + 1))
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(max(end - size[end], 0))
        return ends.pop()

    @staticmethod
    def _written(last: list[int], size: list[int], end: int) -> list[int]:
        out = []
        while end > 0:
            out.append(last[end])
            end -= size[end]
        return out[::-1]


class ByteBpe:
    """Encode and decode whole texts; each distinct word goes through the transducer once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.machine = BpeTransducer(ranks)
        self.split = regex.compile(pattern).findall
        self.cache = WordCache(self._encode_new)
        size = max(ranks.values()) + 1
        self.bytes_of = [self.machine.tokens.get(i, b"") for i in range(size)]
        self.decimal = [str(i) for i in range(size)].__getitem__

    def _encode_new(self, words: list[str]) -> list[bytes]:
        out, pieces = [], {}
        for word in words:
            ids: list[int] = []
            for piece in self.split(word):
                found = pieces.get(piece)
                if found is None:
                    data = piece.encode("utf-8", "replace")
                    whole = self.ranks.get(data)
                    found = pieces[piece] = self.machine.encode(data) if whole is None else [whole]
                ids += found
            out.append(np.array(ids, "<u4").tobytes())
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(b, "<u4") for b in self.cache.encode(texts)]

    def decode_stream(self, ids: np.ndarray, step: int = 65_536) -> Iterator[str]:
        """Text of ``ids`` in parts; each part ends with a whole character."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        token = self.bytes_of.__getitem__
        for i in range(0, len(ids), step):
            yield machine.decode(b"".join(map(token, ids[i:i + step].tolist())))
        yield machine.decode(b"", True)


@lru_cache(maxsize=2)
def codec(path: str) -> ByteBpe:
    """One codec per rank file and Python process."""
    return ByteBpe(load_ranks(path))


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col``, ``ids`` (little-endian unsigned 32-bit integers).

    A null text counts as empty and gets no ids.  Rows are independent:
    repeated rows and ids, and null ids, come out as they went in.
    """
    def ids(_: pa.Array, texts: list[str]) -> dict:
        return {"ids": [i.tobytes() for i in codec(ranks_path).encode(texts)]}

    return map_texts(docs, ids, "ids binary", id_col, text_col)


def decode(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Text of token ids as ``encode`` returns them: ``id_col``, ``text``; null ids count as none."""
    def texts(_: pa.Array, ids: list[bytes]) -> dict:
        c = codec(ranks_path)
        return {"text": ["".join(c.decode_stream(np.frombuffer(i, "<u4"))) for i in ids]}

    return map_texts(encoded, texts, "text string", id_col, ids_col)


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text and decode it again, in one pass: token count and digests of both results.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256``
    over the decoded text's UTF-8 bytes.  A null text counts as empty.
    """
    def digests(_: pa.Array, texts: list[str]) -> dict:
        c = codec(ranks_path)
        out: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for ids in c.encode(texts):
            text = hashlib.sha256()
            for part in c.decode_stream(ids):
                text.update(part.encode())
            decimal = ",".join(map(c.decimal, ids.tolist()))
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(hashlib.sha256(decimal.encode()).hexdigest())
            out["decoded_sha256"].append(text.hexdigest())
        return out

    return map_texts(docs, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
