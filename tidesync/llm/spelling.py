"""Grouping the spelling variants of a corpus's words, by a scan of its sorted vocabulary.

Two words that differ by one edit share their first or their last half, so the vocabulary is sorted
once forwards and once backwards, and only runs of words with a common half are compared. In a
sorted run, words with a common prefix lie together and need the rows of the edit matrix for it only
once. Only three cells around the diagonal can hold one edit or less; where all three exceed it, the
whole range of words with that prefix is passed over.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import in_groups, stored

_AT_ONCE = 20_000  # words that look for others at the same time
_HELD = 200_000  # different words that a worker counts before it hands them on


def count_words(docs: DataFrame, least_length: int = 7, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of each word of at least ``least_length`` letters.

    Words are maximal runs of the letters A to Z and of the characters from U+00C0 to U+00FF; only A to Z
    are lower-cased. Repeated rows count each time; a NULL or empty text has no words.
    """
    # In Latin-1 every letter that counts is one byte; others become a question mark.
    word = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def take() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                             ["word", "n"])
            found.clear()
            return out
        for batch in batches:
            for value in batch.column(0):
                found.update(word.findall((value.as_py() or "").encode("latin-1", "replace").lower()))
                if len(found) > _HELD:
                    yield take()
        yield take()
    return (docs.select(F.col(text).cast("string")).mapInArrow(run, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).select(F.decode("word", "ISO-8859-1").alias("word"), "n"))


def _near_rows(letters: np.ndarray, length: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that differ by one edit, each in both orders.

    ``letters`` holds sorted different words of ``size`` or ``size - 1`` letters, padded with 0. Rows
    are compared when they agree in the first ``shared`` letters, and one of a pair has ``size``.
    """
    count, size = letters.shape
    same = np.cumprod(letters[1:] == letters[:-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int32)
    common = np.concatenate([np.zeros(1, np.int32), same])  # letters shared with the row before
    padded = np.concatenate([letters, np.zeros((count, 2), np.uint8)], axis=1)

    def ranges(depth: int) -> np.ndarray:
        return np.append(np.flatnonzero(common < depth), count)
    starts = ranges(shared)
    alone = np.repeat(np.diff(starts) == 1, np.diff(starts))
    asking = np.flatnonzero(~alone)
    found = []
    for at in range(0, len(asking), _AT_ONCE):
        word = asking[at: at + _AT_ONCE]
        which = np.searchsorted(starts, word, "right") - 1
        first, last = starts[which], starts[which + 1]
        # Edits between a prefix of the range and the word's prefix that is one shorter, as long, one longer.
        before, level, after = (np.full(len(word), v, np.uint8) for v in (1, 0, 1))
        for depth in range(shared, size):
            inner = ranges(depth + 1)
            begin, end = np.searchsorted(inner, first), np.searchsorted(inner, last)
            each = end - begin
            parent = np.repeat(np.arange(len(word)), each)
            child = np.arange(len(parent)) + np.repeat(begin - (np.cumsum(each) - each), each)
            word, before, level, after = word[parent], before[parent], level[parent], after[parent]
            first, last = inner[child], inner[child + 1]
            letter = padded[first, depth]
            if depth == size - 1:  # the shorter words of the run end here
                ends = letter == 0
                hit = ends & (after <= 1) & (length[word] == size)
                found.append((word[hit], first[hit]))
            new_before = np.minimum(before + (padded[word, depth - 1] != letter), level + 1)
            new_level = np.minimum(np.minimum(level + (padded[word, depth] != letter), after + 1), new_before + 1)
            new_after = np.minimum(after + (padded[word, depth + 1] != letter), new_level + 1)
            stay = (np.minimum(np.minimum(new_before, new_level), new_after) <= 1) & (letter != 0)
            word, first, last, before, level, after = (x[stay] for x in (word, first, last, new_before, new_level, new_after))
        hit = (np.where(length[word] == size, level, before) <= 1) & (word != first)
        found.append((word[hit], first[hit]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([w for w, _ in found]), np.concatenate([f for _, f in found])


def _search(size: int, backwards: bool, words: pa.Array, n: np.ndarray) -> list[np.ndarray]:
    """For each word of a run with near ones: itself, their number, the most frequent one and its count."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset: words.offset + len(words) + 1].astype(np.int64)
    length = np.diff(offsets)
    row = np.repeat(np.arange(len(words)), length)
    letters = np.zeros((len(words), size), np.uint8)
    letters[row, np.arange(len(row)) - np.repeat(offsets[:-1] - offsets[0], length)] = np.frombuffer(
        words.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    word, near = _near_rows(letters, length, size - size // 2 if backwards else size // 2)
    if backwards:
        place = length[:, None] - 1 - np.arange(size)
        letters = np.where(place >= 0, np.take_along_axis(letters, np.maximum(place, 0), 1), 0).astype(np.uint8)
        # Pairs with a common first half are found forwards.
        new = (letters[word, : size // 2] != letters[near, : size // 2]).any(axis=1)
        word, near = word[new], near[new]
    texts = np.ascontiguousarray(letters).view(f"S{size}").ravel()
    order = np.lexsort((texts[near], -n[near], word))
    word, near = word[order], near[order]
    begin = np.flatnonzero(np.diff(word, prepend=-1))
    return [texts[word[begin]], np.diff(np.append(begin, len(word))), texts[near[begin]], n[near[begin]]]


def near_words(words: DataFrame) -> DataFrame:
    """How many words differ from a word by exactly one inserted, deleted or replaced letter, and the most frequent.

    ``words`` has different ``word`` values of at least two letters up to U+00FF, and ``n``. Returns
    ``word``, ``n_near``, ``near`` and ``near_n`` of each word that has any; among equally frequent ones
    ``near`` is the first in code-point order.
    """
    # A pair is compared among the words as long as its longer one and those one letter shorter.
    size = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size")
    ways = words.select("word", "n", size).select(
        "n", "size", F.explode(F.array(F.struct(F.lit(False).alias("backwards"), F.col("word").alias("text")),
                                       F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("text")))).alias("way"))
    half = F.floor(F.col("size") / 2).cast("int")
    shared = F.when(F.col("way.backwards"), F.col("size") - half).otherwise(half)
    rows = ways.select(
        F.concat(F.lpad(F.col("size").cast("string"), 10, "0"), F.when(F.col("way.backwards"), "b").otherwise("f"),
                 F.substring("way.text", F.lit(1), shared)).alias("run"),
        F.encode("way.text", "ISO-8859-1").alias("text"), "n")

    def each(table: pa.Table) -> pa.RecordBatch | None:
        if not table.num_rows:
            return None
        kind = np.array([r[:11] for r in table.column("run").to_pylist()])
        n = table.column("n").to_numpy()
        text = table.column("text").combine_chunks()
        text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
        edges = [0, *(np.flatnonzero(kind[1:] != kind[:-1]) + 1).tolist(), len(kind)]
        parts = [_search(int(kind[a][:10]), kind[a][10] == "b", text.slice(a, b - a), n[a:b]) for a, b in zip(edges, edges[1:])]
        columns = [[x for part in parts for x in part[i].tolist()] for i in range(4)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64()) * 2)],
                                          ["word", "n_near", "near", "near_n"])
    found = rows.repartition("run").sortWithinPartitions("run", "text").mapInArrow(
        in_groups("run", each), "word binary, n_near long, near binary, near_n long")
    best = F.min(F.struct(-F.col("near_n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        F.decode("word", "ISO-8859-1").alias("word"), "n_near",
        F.decode("best.near", "ISO-8859-1").alias("near"), (-F.col("best.col1")).alias("near_n"))


def _last_of(links: DataFrame) -> DataFrame:
    """Follow ``word`` -> ``form`` to the end of each chain: ``word`` and ``root``. Each round doubles the steps."""
    state = stored(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if state.join(further, "root", "left_semi").isEmpty():
            return state
        state = stored(state.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def group_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10,
                   text: str = "text") -> DataFrame:
    """Lead rare spellings of the words of a corpus to the frequent ones.

    Words are those of ``count_words`` that occur at least ``least_count`` times. A word's ``form`` is,
    of the words one edit away, the most frequent (the first in code-point order among equals), if it
    occurs at least ``ratio`` times as often; ``root`` is what following forms ends at, or the word
    itself. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (words one edit away) and ``form_n``.
    An empty table gives no rows; columns other than the text are not read.
    """
    words = stored(count_words(docs, least_length, text).where(F.col("n") >= least_count), "vocabulary")
    rows = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    rows = stored(rows.select("word", F.when(is_form, F.col("near")).alias("form"), "n",
                              F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")),
                  "variants")
    roots = _last_of(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
