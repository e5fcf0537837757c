"""Token ids of texts under a word-based BPE vocabulary.

Such a tokenizer drops white space and never joins what white space parts, nor a
letter and the mark behind it.  So each distinct word is encoded once, whatever
marks follow it, and texts are put together from their words.
A table of plain arrays, sorted by the words' hashes, holds the ids: some 35 bytes
a word, so that a worker can know a million of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from .textbytes import buffer_of, words

#: Words whose ids are kept in a Python worker, at most; beyond it, those not met for longest go.
KEPT_WORDS = 1_000_000
_LETTERS, _MARKS, _LOWER = np.zeros(256, bool), np.zeros(256, bool), np.arange(256, dtype=np.uint8)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARKS[list(b".,;:!?*#$%&)-")] = True
_LOWER[0x41:0x5B] += 0x20
_open: dict[tuple[str, bool], WordTokens] = {}


def spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``first``, ``first + 1``, ... of each range of ``size`` places, one range after the other."""
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


class WordTokens:
    """Encodes texts to unsigned 32-bit ids.  With ``literal``, the names of special tokens are ordinary text."""

    def __init__(self, path: str, literal: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = literal
        self.special = [] if literal else [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.slice = 0
        self.code = np.zeros(0, np.uint64)  # hashes of the known words, sorted
        self.met = np.zeros(0, np.int32)  # the last slice with each word
        self.first = np.zeros(0, np.int32)  # where the word's ids begin in ``ids``, and how many they are
        self.size = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    @classmethod
    def at(cls, path: str, literal: bool = False) -> WordTokens:
        """One instance per file and process."""
        if (path, literal) not in _open:
            _open[path, literal] = cls(path, literal)
        return _open[path, literal]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (and the last one's end).  Null is empty."""
        data, offsets = buffer_of(texts)
        lower = _LOWER[data]
        # the tokenizer ignores case but for its special tokens
        if not any(name in lower.tobytes() for name in self.special):
            data = lower
        start, end, code = words(data, parted=(_LETTERS, _MARKS))
        distinct, one, which = np.unique(code, return_index=True, return_inverse=True)
        self.slice += 1
        place = np.searchsorted(self.code, distinct)
        new = np.append(self.code, np.uint64(0))[place] != distinct
        new |= place == len(self.code)
        if new.any():
            some = one[new]
            self._learn(distinct[new], place[new], [data[a:b].tobytes() for a, b in zip(start[some], end[some])])
            place = np.searchsorted(self.code, distinct)
        self.met[place] = self.slice
        size = self.size[place][which].astype(np.int64)
        ids = self.ids[spread(self.first[place][which].astype(np.int64), size)]
        bounds = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(start, offsets)]
        if len(self.code) > KEPT_WORDS:
            self._forget()
        return ids, bounds

    def _learn(self, code: np.ndarray, place: np.ndarray, new: list[bytes]) -> None:
        parts = []
        for at in range(0, len(new), 500):
            some = [w.decode() for w in new[at : at + 500]]
            encoded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begin = np.cumsum([0, *(len(w) + 1 for w in some)])
            bounds = np.searchsorted([a for a, _ in encoded.offsets], begin)
            parts.append((np.array(encoded.ids, np.uint32), np.diff(bounds)))
        ids, size = (np.concatenate(x) for x in zip(*parts))
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, ids])
        for name, values in (("code", code), ("met", self.slice), ("first", first), ("size", size)):
            setattr(self, name, np.insert(getattr(self, name), place, values))

    def _forget(self) -> None:
        """Keep the half of the words that were met last."""
        keep = np.sort(np.argsort(-self.met, kind="stable")[: KEPT_WORDS // 2])
        self.ids = self.ids[spread(self.first[keep].astype(np.int64), self.size[keep].astype(np.int64))]
        self.code, self.met, self.size = self.code[keep], self.met[keep], self.size[keep]
        self.first = (np.cumsum(self.size) - self.size).astype(np.int32)
