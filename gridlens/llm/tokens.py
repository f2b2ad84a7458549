"""Token ids of whole documents, tokenizing each distinct piece of text once per Python worker.

For tokenizers that lower-case their input, drop white space and never join a
letter with a following ASCII sign: then a text's ids are those of its pieces
in a row, and pieces recur far more often than they are new.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from gridlens.llm.arrays import BETWEEN_SPACES, PAD, hash_words, word_spans

_LETTER = np.zeros(256, bool)
_LETTER[0x61:0x7B] = True
_SIGN = np.zeros(256, bool)
_SIGN[0x21:0x80] = True
_SIGN &= ~_LETTER


class PieceTokenizer:
    """Ids by piece in a hash table of fixed size, which starts anew when half full."""

    def __init__(self, path: str, bits: int = 21):
        self.tokenizer = Tokenizer.from_file(path)
        # Words of a to z alone need no normalizing and no pattern to part them.
        plain = json.loads(self.tokenizer.to_str()) | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}
        self.plain = Tokenizer.from_str(json.dumps(plain))
        self.special = [str(token) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.bits = bits
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.entry = np.zeros(1 << self.bits, np.int32)
        self.begin = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, or the free one where it belongs."""
        last = len(self.keys) - 1
        slots = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        rest = np.arange(len(hashes))
        while len(rest):
            there = self.keys[slots[rest]]
            rest = rest[(there != hashes[rest]) & (there != 0)]
            slots[rest] = (slots[rest] + 1) & last
        return slots

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        if len(self.begin) + len(hashes) > len(self.keys) // 2:
            self._clear()
        plain = np.fromiter((piece.isascii() and piece.isalpha() for piece in pieces), bool, len(pieces))
        parts = [np.flatnonzero(plain), np.flatnonzero(~plain)]
        encoded = [self._encode(t, [pieces[i] for i in part]) for t, part in zip((self.plain, self.tokenizer), parts) if len(part)]
        hashes = hashes[np.concatenate(parts)]
        ids, ends = np.concatenate([e[0] for e in encoded]), np.cumsum(np.concatenate([e[1] for e in encoded]))
        entries = np.arange(len(hashes), dtype=np.int32) + len(self.begin) - 1
        self.begin = np.concatenate([self.begin, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        rest = np.arange(len(hashes))
        while len(rest):  # of hashes that want the same free slot one gets it, the others look on
            slots = self._slots(hashes[rest])
            self.keys[slots] = hashes[rest]
            won = self.keys[slots] == hashes[rest]
            self.entry[slots[won]] = entries[rest[won]]
            rest = rest[~won]

    def _encode(self, tokenizer: Tokenizer, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces and how many each has."""
        if not self.special:
            found = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            return np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found])
        # One long text is faster than many short ones; a special token parts the pieces.
        mark = tokenizer.token_to_id(self.special[0])
        ids = np.array(tokenizer.encode_batch_fast([f" {self.special[0]} ".join(pieces)], add_special_tokens=False)[0].ids, np.uint32)
        cuts = np.concatenate([[-1], np.flatnonzero(ids == mark), [len(ids)]])
        return ids[ids != mark], np.diff(cuts) - 1

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-cased texts (as ``text_bytes`` returns them), and where each text's ids begin, with the total at the end."""
        starts, ends, first = _pieces(data, offsets)
        hashes = hash_words(data, starts, ends)
        hashes[hashes == 0] = 1
        slots = self._slots(hashes)
        missing = np.flatnonzero(self.keys[slots] == 0)
        if len(missing):
            new, where = np.unique(hashes[missing], return_index=True)
            raw, where = data.tobytes(), missing[where]
            before = len(self.begin)
            self._learn(new, [raw[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist())])
            if len(self.begin) < before + len(new):  # the table began anew without the other pieces
                others = np.unique(hashes[~np.isin(hashes, new)], return_index=True)
                where = np.flatnonzero(~np.isin(hashes, new))[others[1]]
                self._learn(others[0], [raw[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist())])
            slots = self._slots(hashes)
        entries = self.entry[slots]
        begin, size = self.begin[entries], self.begin[entries + 1] - self.begin[entries]
        bounds = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - bounds[:-1], size) + np.arange(bounds[-1])]
        return self._with_special(data, offsets, ids, bounds[first])

    def _with_special(self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts that spell out a special token are encoded whole, since such a token may span pieces."""
        raw = data[: len(data) - PAD].tobytes()
        if not any(s.encode() in raw for s in self.special):
            return ids, bounds
        texts = [raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        parts = [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32) if any(s in text for s in self.special) else ids[a:b]
            for text, a, b in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist())
        ]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between white space, cut wherever an ASCII letter meets a following ASCII sign."""
    starts, ends, _ = word_spans(data, offsets, BETWEEN_SPACES)
    cuts = np.flatnonzero(_LETTER[data[: len(data) - PAD - 1]] & _SIGN[data[1 : len(data) - PAD]]) + 1
    cuts = cuts[~np.isin(cuts, offsets)] if len(cuts) else cuts
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The worker's tokenizer; its table lives as long as the worker."""
    return PieceTokenizer(path)
