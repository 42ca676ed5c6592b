"""Token ids of whole texts from a byte-level BPE tokenizer file, encoded a batch at a time.

A byte-level tokenizer never joins a character with white space that follows it, nor an ASCII
letter or digit with ASCII punctuation other than an apostrophe, so a text falls into pieces that
are encoded independently. Words repeat: each worker encodes a piece once and afterwards copies
its ids, found by a 64-bit hash of its bytes.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .words import _SLICE, hash_spans, text_bytes

_BLANKS = b" \t\n\v\f\r"
#: 0 for white space, 1 for ASCII letters and digits, 3 for ASCII punctuation but the apostrophe, 7 for the rest.
_KINDS = np.array([0 if b in _BLANKS else 1 if chr(b).isalnum() and b < 128 else 3 if 32 < b < 127 and b != 39 else 7
                   for b in range(256)], np.uint8)
_NEAR_BITS = 20
#: White space beyond ASCII; texts with any are encoded whole.
_OTHER_BLANKS = "[\u0085   -     　]"


class Encoder:
    """Encodes texts as ``tokenizers`` does with ``add_special_tokens=False``.

    ``remembered`` bounds the pieces that a worker keeps between batches (about 40 bytes each); beyond
    it the worker starts anew, which costs time but changes no result.
    """

    def __init__(self, path: str, remembered: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_OTHER_BLANKS, *special])
        # A byte-level vocabulary writes each byte as one character.
        self.id_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in
                                  range(self.tokenizer.get_vocab_size())], np.int64)
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # ascending
        self.begin = np.zeros(0, np.int64)  # of each key's ids
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        # The last piece seen for each value of a hash's top bits: most pieces are found here at once.
        self.near_key = np.zeros(1 << _NEAR_BITS, np.uint64)
        self.near_begin = np.zeros(1 << _NEAR_BITS, np.int64)
        self.near_length = np.zeros(1 << _NEAR_BITS, np.int64)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces, where each one's begin and how many they are.

        Pieces that begin with white space and end without are encoded joined, since a call costs
        more than a word; the bytes that each id stands for tell where a piece ends.
        """
        length = np.zeros(len(pieces), np.int64)
        joined = [i for i, p in enumerate(pieces) if p[0] in _BLANKS and p[-1] < 128 and p[-1] not in _BLANKS
                  and b"<" not in p]
        alone = sorted(set(range(len(pieces))) - set(joined))
        runs = [joined[i:i + 1000] for i in range(0, len(joined), 1000)]
        texts = [b"".join(pieces[i] for i in run).decode() for run in runs] + [pieces[i].decode() for i in alone]
        found = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        for run, ids in zip(runs, found):
            ends = np.cumsum([len(pieces[i]) for i in run])
            upto = np.searchsorted(np.cumsum(self.id_bytes[ids]), ends, "right")
            length[run] = np.diff(upto, prepend=0)
        length[alone] = [len(x) for x in found[len(runs):]]
        flat = np.concatenate(found)
        order = np.array([*joined, *alone], np.int64)
        begin = np.zeros(len(pieces), np.int64)
        begin[order] = np.cumsum(length[order]) - length[order]
        return flat, begin, length

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        """Remember new pieces, given by ascending keys."""
        ids, begin, length = self._encode_pieces(pieces)
        begin = begin + len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.begin = np.insert(self.begin, at, begin)
        self.length = np.insert(self.length, at, length)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array and each text's first one (one more entry than texts). NULL has none."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        kinds = _KINDS[data]
        begins = np.zeros(len(data), dtype=bool)
        begins[1:] = ((kinds[1:] == 0) & (kinds[:-1] != 0)) | (kinds[1:] ^ kinds[:-1] == 2)
        whole = pc.match_substring_regex(texts, self.whole).fill_null(False)
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            begins[offsets[i]: offsets[i + 1]] = False
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        if len(self.keys) > self.remembered:
            self._forget()
        keys = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            upto = max(at + 1, int(np.searchsorted(ends, starts[at] + _SLICE, "right")))
            keys[at:upto] = hash_spans(data[starts[at]: ends[upto - 1]], starts[at:upto] - starts[at],
                                       ends[at:upto] - starts[at])
            at = upto
        begin, length = self._look_up(keys, data, starts, ends)
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(begin - before[:-1], length)]
        return ids, before[np.searchsorted(starts, offsets)]

    def _look_up(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[
            np.ndarray, np.ndarray]:
        """Where the ids of pieces lie and how many they are."""
        near = keys >> np.uint64(64 - _NEAR_BITS)
        missed = np.flatnonzero(self.near_key[near] != keys)
        begin, length = self.near_begin[near], self.near_length[near]
        if len(missed):
            begin[missed], length[missed] = self._find(keys[missed], data, starts[missed], ends[missed])
            slots = near[missed]
            self.near_begin[slots], self.near_length[slots] = begin[missed], length[missed]
            self.near_key[slots] = keys[missed]
        return begin, length

    def _find(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[
            np.ndarray, np.ndarray]:
        """The same by a search among all known pieces; others are encoded now."""
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            self._learn(keys[~known], [data[starts[i]:ends[i]].tobytes() for i in first[~known]])
            at = np.searchsorted(self.keys, keys)
        return self.begin[at][which], self.length[at][which]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def with_end(ids: np.ndarray, firsts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append one id to every text's ids."""
    return np.insert(ids, firsts[1:], end_id), firsts + np.arange(len(firsts))
