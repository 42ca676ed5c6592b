"""Words of texts as 64-bit hashes, computed with numpy over whole Arrow batches.

A word is a maximal run of bytes that a 256-entry table marks as word bytes; every table
used here separates on ASCII characters only, so working on UTF-8 bytes gives the same words
as working on characters. Texts are read in slices of a few hundred kilobytes that end between
words, so temporary arrays stay small however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_table(separators: bytes) -> np.ndarray:
    """Word bytes: all but the given ASCII ones."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = byte_table(b" \t\n\v\f\r")
#: Digits, lower-case letters and every character beyond ASCII; apply after lower-casing.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isdigit() and not "a" <= chr(b) <= "z"))
#: Turns A-Z into a-z and leaves every other byte alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of MurmurHash3), so that any of them can be used alone."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: np.uint64) -> np.ndarray:
    out = np.full(_SLICE + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """Powers 0..size-1 of a base, kept for slices of the usual size."""
    if int(base) not in _POWERS:
        _POWERS[int(base)] = _powers(base)
    table = _POWERS[int(base)]
    if size > len(table):
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
    return table[:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and each text's start (one more entry than texts). NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end (exclusive); no word spans two texts."""
    inside = table[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = before.copy()
    after[:-1] = inside
    after[-1] = False
    edges = offsets[(offsets >= 0) & (offsets <= len(data))]
    starts = after & ~before
    starts[edges] = after[edges]
    ends = before & ~after
    ends[edges] = before[edges]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from one running sum over the data."""
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), dtype=np.uint64, out=running[1:])
    return mix((running[ends] - running[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def hash_words(texts: pa.Array, table: np.ndarray = NOT_BLANK, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All words of all texts as 64-bit hashes in order, and each text's first word (one more entry than texts)."""
    data, offsets = text_bytes(texts)
    hashes, begins = [], []
    for at, part in _slices(data, table, lower):
        near = offsets[np.searchsorted(offsets, at): np.searchsorted(offsets, at + len(part), "right")] - at
        starts, ends = find_words(part, near, table)
        hashes.append(hash_spans(part, starts, ends))
        begins.append(starts + at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets).astype(np.int64)


def _slices(data: np.ndarray, table: np.ndarray, lower: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a few hundred kilobytes that end where no word goes on, with their positions."""
    fold = LOWER if lower else np.arange(256, dtype=np.uint8)
    at = 0
    while at < len(data):
        end, look = min(at + _SLICE, len(data)), 256
        while end < len(data) and table[fold[data[end - 1]]]:
            gaps = np.flatnonzero(~table[fold[data[end: end + look]]])
            end = min(end + (int(gaps[0]) if len(gaps) else look), len(data))
            if len(gaps):
                break
            look *= 2
        yield at, fold[data[at:end]]
        at = end


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words within each text, and each text's first one.

    A text with fewer words, but not none, has its whole sequence as the only one.
    """
    counts = np.diff(firsts)
    short = (counts > 0) & (counts < size)
    value = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        value = value * _BASE + words[k: k + len(value)]
    value = mix(value)
    each = np.where(short, 1, np.maximum(counts - size + 1, 0))
    out_firsts = np.concatenate([[0], np.cumsum(each)]).astype(np.int64)
    take = np.arange(out_firsts[-1]) + np.repeat(firsts[:-1] - out_firsts[:-1], each)
    out = np.empty(len(take), dtype=np.uint64)
    whole = np.repeat(~short, each)
    out[whole] = value[take[whole]]
    for i in np.flatnonzero(short):
        h = np.uint64(counts[i])
        with np.errstate(over="ignore"):
            for w in words[firsts[i]: firsts[i + 1]]:
                h = h * _BASE + w
        out[out_firsts[i]] = mix(np.array([h], dtype=np.uint64))[0]
    return out, out_firsts
