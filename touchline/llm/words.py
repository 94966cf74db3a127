"""Token ids of whole texts, with each distinct word tokenised once.

No tokenizer used here joins characters across the end of a word with the one
space before it, so the ids of a text are those of its words in a row.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# White space as the tokenizers' patterns define it (the Unicode property).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Words with the one space before them, and runs of white space.
WORDS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# The same, with letters cut off before an ASCII character that is none, where patterns with separate contractions
# end a piece too.
FINER = re.compile(rf" ?[{LETTERS}]+(?=[\0-@\[-`{{-\x7f]|\Z)|{WORDS.pattern}")
PLAIN = re.compile(rf" ?[{LETTERS}]+")


class WordCache:
    """Ids of texts as little-endian unsigned 32-bit bytes.

    ``encode_new`` gets distinct words and returns the id bytes of each.  Two
    generations of at most ``limit`` words and one batch bound the memory.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], words: re.Pattern = WORDS,
                 limit: int = 120_000):
        self.encode_new = encode_new
        self.words = words
        self.limit = limit
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.words.findall(t) for t in texts]
        missing = []
        for word in set().union(*split).difference(self.young):
            ids = self.old.get(word)
            if ids is None:
                missing.append(word)
            else:
                self.young[word] = ids
        if missing:
            self.young.update(zip(missing, self.encode_new(missing)))
        known = self.young.__getitem__
        out = [b"".join(map(known, words)) for words in split]
        if len(self.young) > self.limit:
            self.old, self.young = self.young, {}
        return out


class LibraryTokenizer:
    """A tokenizer file of the ``tokenizers`` library; special tokens in a text are ordinary text.

    A word of Latin letters is one piece for the tokenizer's pattern, so it goes
    to the tokenizer's model at once, in the form that the steps before the
    model would give it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.forms = {c: self._form(chr(c)) for c in range(256) if PLAIN.fullmatch(chr(c))}
        self.forms[ord(" ")] = self._form(" a").removesuffix(self._form("a"))
        self.cache = WordCache(self._encode_new, FINER, limit=300_000)
        self.encode = self.cache.encode

    def _form(self, word: str) -> str:
        """A word as the tokenizer's model sees it."""
        normalizer = self.tokenizer.normalizer
        word = normalizer.normalize_str(word) if normalizer else word
        (form, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(word)
        return form

    def _encode_new(self, words: list[str]) -> list[bytes]:
        tokenize, forms, pack = self.tokenizer.model.tokenize, self.forms, struct.pack
        out: list[bytes | None] = []
        for w in words:
            if PLAIN.fullmatch(w):
                ids = [t.id for t in tokenize(w.translate(forms))]
                out.append(pack(f"<{len(ids)}I", *ids))
            else:
                out.append(None)
        others = iter(self._encode_others([w for w, ids in zip(words, out) if ids is None]))
        return [next(others) if ids is None else ids for ids in out]

    def _encode_others(self, words: list[str], together: int = 1000) -> list[bytes]:
        out: list[bytes] = []
        for i in range(0, len(words), together):
            group = words[i:i + together]
            found = self.tokenizer.encode(group, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            owner = np.array(found.word_ids, np.int64)  # each token's word in the group
            ends = (np.searchsorted(owner, np.arange(len(group) + 1)) * 4).tolist()
            out += [ids[a:b] for a, b in zip(ends, ends[1:])]
        return out


@lru_cache(maxsize=2)
def library_tokenizer(path: str) -> LibraryTokenizer:
    """One tokenizer per file and Python process."""
    return LibraryTokenizer(path)
