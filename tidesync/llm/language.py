"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit a binary classifier over byte trigrams tells whether
a text reads like the languages whose codeword has a 1 there; the text gets the language whose
codeword loses least, weighted by how sure each classifier is. Where two codewords lose almost
the same, the result is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import and_whole, in_slices, with_text
from .words import LOWER, text_bytes

UNDETERMINED = "und"
_BITS = 15
_NONE = 1 << _BITS  # stands for trigrams that don't count
_FOLD = np.array([LOWER[b] if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)
_SLICE = 1 << 17


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Hashed trigrams of letters and word ends, one for each byte position, in slices with their position."""
    for at in range(0, len(data), _SLICE):
        part = np.full(min(_SLICE, len(data) - at) + 2, 32, np.uint32)
        own = _FOLD[data[at: at + len(part)]]
        part[:len(own)] = own
        code = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        out = ((code * np.uint32(2654435761)) >> np.uint32(32 - _BITS)).astype(np.int64)
        out[(part[1:-1] == 32) & ((part[:-2] == 32) | (part[2:] == 32))] = _NONE
        ends = offsets[np.searchsorted(offsets, at + 1): np.searchsorted(offsets, at + len(part), "right")] - at
        for back in (1, 2):
            last = ends - back
            out[last[(last >= 0) & (last < len(out))]] = _NONE
        yield at, out


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (+1 and -1) and each bit's weight for every trigram."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(n: int) -> np.ndarray:
    """Codewords for n languages: all different splits in two for few, random ones for many."""
    if n < 2:
        return np.ones((n, 0))
    if n <= 7:
        splits = np.arange(1, 1 << (n - 1))
        return np.array([2.0 * ((splits >> i) & 1) - 1 for i in range(n)])
    bits = 12 * int(np.ceil(np.log2(n)))
    rng = np.random.default_rng(n)
    return np.stack([rng.permutation(np.where(np.arange(n) % 2, 1.0, -1.0)) for _ in range(bits)], axis=1)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all rows that have a text and a language.

    Workers count trigrams for each language; what reaches the driver is one sum for each language
    and trigram bucket (32,768 of them), however many documents there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in in_slices(batches):
            data, offsets = text_bytes(batch.column(0))
            labels = batch.column(1).dictionary_encode()
            names, label = labels.dictionary.to_pylist(), labels.indices.to_numpy()
            which = np.repeat(label, np.diff(offsets))
            total = np.zeros(len(names) * (_NONE + 1), np.int64)
            for at, grams in _trigrams(data, offsets):
                total += np.bincount(which[at: at + len(grams)] * (_NONE + 1) + grams, minlength=len(total))
            for name, own in zip(names, total.reshape(len(names), _NONE + 1)):
                sums[name] = sums.get(name, 0) + own[:_NONE]
        for name, own in sums.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen),
                                              pa.array(own[seen])], ["lang", "gram", "n"])

    labelled = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")) \
        .where("text is not null and lang is not null")
    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = counts.toArrow()
    names = sorted(set(rows["lang"].to_pylist()))
    seen = np.full((len(names), _NONE), 0.5)
    if len(names):
        at = pc.index_in(rows["lang"], pa.array(names)).to_numpy()
        seen[at, rows["gram"].to_numpy()] += rows["n"].to_numpy()
    share = seen / seen.sum(1, keepdims=True)
    codes = codewords(len(names))
    weights = np.zeros((_NONE + 1, codes.shape[1]), np.float32)
    for bit in range(codes.shape[1]):
        ones = codes[:, bit] > 0
        weights[:_NONE, bit] = np.log(share[ones].mean(0)) - np.log(share[~ones].mean(0))
    return LanguageModel(names, codes, weights)


def predict(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text",
            least_lead: float = 0.05, whole: bool = False) -> DataFrame:
    """The language of each whole text.

    Returns one row per input row: ``doc_id``, ``lang`` (``und`` where the text is NULL or has no
    letter, or nothing was learned), ``score`` (0 to 1) and ``ambiguous``: the best language leads
    the second by less than ``least_lead`` in score. With ``whole`` each row also has its ``text`` and,
    as struct ``source``, its other columns; without, those are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNDETERMINED], dtype=object)
        for batch in in_slices(batches):
            texts = batch.column(1)
            data, offsets = text_bytes(texts)
            sums, n = np.zeros((len(texts), own.codes.shape[1])), np.zeros(len(texts))
            for at, grams in _trigrams(data, offsets):
                first = int(np.searchsorted(offsets, at, "right")) - 1
                last = int(np.searchsorted(offsets, at + len(grams)))
                rows = np.arange(first, last)
                rows = rows[offsets[rows + 1] > np.maximum(offsets[rows], at)]
                cuts = np.maximum(offsets[rows] - at, 0)
                sums[rows] += np.add.reduceat(own.weights[grams], cuts, axis=0)
                n[rows] += np.add.reduceat((grams != _NONE).astype(np.int64), cuts)
            # Trigrams of one text depend on each other: beyond 400 they add no certainty.
            margins = sums / np.maximum(n, 1)[:, None] * np.minimum(n, 400)[:, None] / 4
            loss = np.stack([np.logaddexp(0, -margins * code).sum(1) for code in own.codes] or
                            [np.zeros(len(texts))], axis=1)
            share = np.exp(loss.min(1, keepdims=True) - loss)
            share /= share.sum(1, keepdims=True)
            best, ranked = loss.argmin(1), np.sort(share, axis=1)
            lead = ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)
            letters = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            known = letters & (len(own.languages) > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(known, names[best], UNDETERMINED), pa.string()),
                 pa.array(np.where(known, ranked[:, -1], 0.0)), pa.array(known & (lead < least_lead)),
                 *(batch.columns[1:] if whole else [])],
                ["doc_id", "lang", "score", "ambiguous", *(["text", "source"] if whole else [])])
    rows = with_text(docs, doc_id, text, whole)
    return rows.mapInArrow(run, and_whole("doc_id long, lang string, score double, ambiguous boolean", rows))
