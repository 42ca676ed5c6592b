"""Ranked lexical search over a block-compressed inverted index, by MaxScore with block maxima.

The index holds, for each shard of documents and each term, its postings in compressed blocks, and
beside each block the largest term count and the shortest document in it. They bound what the block
can add to a score. In each shard the terms that could lift a document among the best by themselves
are read whole; the others only where the bound of a block leaves a document a chance. What a task's
earlier shards found raises the bar for its later ones, and the best of all tasks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .tables import in_groups, in_slices, stored
from .words import ALPHANUMERIC, hash_words

_INDEX = "shard long, term long, n long, words long, last int, most int, shortest int, data binary"
_NO_ID = np.iinfo(np.int64).min


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2**35 in groups of seven bits, the last one of each without its top bit; and each one's bytes."""
    size = 1 + sum((values >= 1 << 7 * k).astype(np.int64) for k in range(1, 5))
    begin = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)
    for k in range(5):
        has = size > k
        out[begin[has] + k] = (values[has] >> 7 * k) & 127 | np.where(size[has] > k + 1, 128, 0)
    return out, size


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    begin = np.concatenate([[0], np.flatnonzero(data < 128)[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, begin)


def _shard(number: int, ids: np.ndarray, length: np.ndarray, terms: np.ndarray, block: int) -> pa.RecordBatch:
    """The index rows of one shard; the first one, without a term, holds its documents."""
    doc = np.repeat(np.arange(len(ids)), length)
    order = np.argsort(terms, kind="stable")
    terms, doc = terms[order], doc[order]
    first = np.flatnonzero((np.diff(terms, prepend=terms[0] ^ 1) != 0) | (np.diff(doc, prepend=-1) != 0))
    terms, doc, count = terms[first], doc[first], np.diff(np.append(first, len(terms)))
    own = np.flatnonzero(np.diff(terms, prepend=terms[0] ^ 1) != 0)
    place = np.arange(len(doc)) - np.repeat(own, np.diff(np.append(own, len(doc))))
    begin = np.flatnonzero(place % block == 0)
    step = np.diff(doc, prepend=0)
    step[begin] = doc[begin]
    data, size = pack_numbers(np.column_stack([step, count]).ravel())
    upto = np.cumsum(size)[1::2]
    docs = np.concatenate([ids, length]).astype("<i8").tobytes()
    ends = np.append(begin[1:], len(doc)) - 1
    offsets = np.concatenate([[0, 0], upto[ends]]) + len(docs)
    offsets[0] = 0
    none = [None]
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(begin) + 1, number)),
        pa.concat_arrays([pa.array(none, pa.int64()), pa.array(terms[begin].view(np.int64))]),
        pa.array(np.append(len(ids), ends - begin + 1)),
        pa.concat_arrays([pa.array([int(length.sum())], pa.int64()), pa.nulls(len(begin), pa.int64())]),
        *(pa.concat_arrays([pa.array(none, pa.int32()), pa.array(x.astype(np.int32))]) for x in (
            doc[ends], np.maximum.reduceat(count, begin), np.minimum.reduceat(length[doc], begin))),
        pa.Array.from_buffers(pa.binary(), len(begin) + 1, [None, pa.py_buffer(offsets.astype(np.int32)),
                                                           pa.py_buffer(docs + data.tobytes())])],
        ["shard", "term", "n", "words", "last", "most", "shortest", "data"])


def build_index(docs: DataFrame, shard_words: int = 2_000_000, block: int = 128, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Write the index of all documents and return it; ``search`` may use it for any queries.

    Terms are lower-cased (A to Z) runs of letters, digits and characters beyond ASCII, told apart by 64-bit
    hashes. A worker closes a shard after about ``shard_words`` terms; a longer document is a shard of its
    own. Texts without terms are left out. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        words = 0
        for batch in in_slices(batches):
            terms, firsts = hash_words(batch.column("text"), ALPHANUMERIC)
            length = np.diff(firsts)
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            held.append((ids[length > 0], length[length > 0], terms))
            words += len(terms)
            if words >= shard_words:
                yield _shard(number, *map(np.concatenate, zip(*held)), block)
                held, words, number = [], 0, number + 1
        if words:
            yield _shard(number, *map(np.concatenate, zip(*held)), block)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return stored(rows.mapInArrow(run, _INDEX), "index", compression="zstd")


class Shard:
    """The postings of one shard for the terms of some queries."""

    def __init__(self, rows: pa.RecordBatch, n_docs: int, n_words: int):
        data = rows.column("data")
        docs = np.frombuffer(data[0].as_buffer(), "<i8").reshape(2, -1)
        self.ids = docs[0]
        self.factor = 8 * self._length_share(docs[1], n_docs, n_words)
        self.data = data
        blocks = rows.slice(1)
        terms, self.n, self.last, most, shortest = (
            blocks.column(c).to_numpy().astype(np.int64) for c in ("term", "n", "last", "most", "shortest"))
        self.bound = self._weight(most, 8 * self._length_share(shortest, n_docs, n_words))
        edges = np.append(np.flatnonzero(np.diff(terms, prepend=terms[0] - 1 if len(terms) else 0)), len(terms)).tolist()
        self.blocks = {int(terms[a]): (a, b) for a, b in zip(edges, edges[1:])}
        self.whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _length_share(length: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
        return 10 + 90 * length * n_docs // n_words

    @staticmethod
    def _weight(count: np.ndarray, factor: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * count // (1000 * count + factor)

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks, and what a term of weight 1 adds to their scores."""
        numbers = unpack_numbers(np.frombuffer(b"".join(self.data[int(b) + 1].as_py() for b in blocks), np.uint8))
        step, count = numbers[::2], numbers[1::2]
        begin = np.cumsum(self.n[blocks]) - self.n[blocks]
        doc = np.cumsum(step)
        doc -= np.repeat(doc[begin] - step[begin], self.n[blocks])
        return doc, self._weight(count, self.factor[doc])

    def best(self, terms: list[tuple[int, int]], k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of at least the ``k`` best documents that score ``bar`` or more; ``terms`` have weights."""
        lists = sorted(((int(self.bound[a:b].max()) * w, a, b, t, w) for t, w in terms if t in self.blocks
                        for a, b in [self.blocks[t]]), reverse=True)
        rest = np.append(np.cumsum([x[0] for x in lists][::-1])[::-1], 0).astype(np.int64)
        score = np.zeros(len(self.ids), np.int64)
        at = 0
        while at < len(lists) and rest[at] >= bar:  # documents with none of the terms so far may still get there
            _, a, b, term, weight = lists[at]
            if term not in self.whole:
                self.whole[term] = self.read(np.arange(a, b))
            doc, value = self.whole[term]
            score[doc] += weight * value
            at += 1
            bar = self._raised(score, k, bar, rest[at])
        left = np.flatnonzero((score + rest[at] >= bar) & (score > 0))
        for i in range(at, len(lists)):
            _, a, b, term, weight = lists[i]
            block = a + np.searchsorted(self.last[a:b], left)
            most = np.where(block < b, self.bound[np.minimum(block, b - 1)] * weight, 0)
            stay = score[left] + most + rest[i + 1] >= bar
            left, block = left[stay], block[stay]
            needed = np.unique(block[block < b])
            if len(needed):
                doc, value = self.read(needed)
                score[doc] += weight * value
                bar = self._raised(score[left], k, bar, 0)
        left = left[(score[left] >= max(bar, 1)) & (self.ids[left] != _NO_ID)]
        return self.ids[left], score[left]

    @staticmethod
    def _raised(score: np.ndarray, k: int, bar: int, rest: int) -> int:
        """The ``k``-th best score so far, where it can exceed what other documents may still get."""
        if len(score) <= k or score.max() < rest:
            return bar
        return max(bar, int(np.partition(score, -k)[-k]))


def _keep_best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search(index: DataFrame, queries: DataFrame, k: int = 10, item_id: str = "item_id", text: str = "text",
           block_terms: int = 200_000) -> DataFrame:
    """The ``k`` best documents for each row of ``queries``: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document of n terms scores, for each different term of the query, w * (10**9 tf div (1000 tf + 8 m)):
    m is 10 + (90 n N) div L, w is floor(1000 ln((2 N + 2) / (2 df + 1))), N and L count all documents with
    a term and all their terms. Only scores above 0 count; among equal ones the smaller id comes first.
    Queries without a term, or none in any document, give no rows; rows that share an item_id are
    ranked each on its own. Documents without an id count in N, L and df but are never returned; those
    that share one are ranked each on its own.

    Queries are searched in blocks of about ``block_terms`` terms, each in a job of its own, so any number
    of them can be asked.
    """
    spark = index.sparkSession
    of_docs = index.where("term is null")
    n_docs, n_words = of_docs.agg(F.sum("n"), F.sum("words")).first()
    item = StructField("item_id", queries.schema[item_id].dataType)
    found = spark.createDataFrame([], StructType([item, StructField("query", LongType()), StructField("doc_id", LongType()),
                                                  StructField("score", LongType())]))
    block: list[tuple[object, list[int]]] = []
    held = asked = 0

    def searched() -> DataFrame:
        terms = spark.createDataFrame([(t,) for t in sorted({t for _, own in block for t in own})], "term long")
        # Bounded by block_terms.
        wanted = index.join(F.broadcast(terms), "term", "left_semi").select(index.columns)
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                  for t, df in wanted.groupBy("term").agg(F.sum("n")).toLocalIterator()}
        asks = spark.sparkContext.broadcast([[(t, weight[t]) for t in own if t in weight] for _, own in block])
        rows = wanted.unionByName(of_docs).repartition("shard").sortWithinPartitions("shard", "term", "last")
        best = rows.mapInArrow(_search(asks, k, n_docs, n_words), "place long, doc_id long, score long")
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)],
                                      StructType([StructField("place", LongType()), item]))
        return stored(best.join(F.broadcast(names), "place").select(
            "item_id", (F.col("place") + asked).alias("query"), "doc_id", "score"), "found")
    if n_docs:
        for name, value in queries.select(item_id, F.col(text).cast("string")).toLocalIterator():
            terms = np.unique(hash_words(pa.array([value], pa.string()), ALPHANUMERIC)[0]).view(np.int64).tolist()
            block.append((name, terms))
            held += len(terms)
            if held >= block_terms:
                found = found.unionByName(searched())
                asked, block, held = asked + len(block), [], 0
        if held:
            found = found.unionByName(searched())
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(asks, k: int, n_docs: int, n_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def each(table: pa.Table) -> None:
            if not table.num_rows:
                return
            rows = table.to_batches()[0]
            edges = np.append(np.flatnonzero(np.diff(rows.column("shard").to_numpy(), prepend=-1)), len(rows)).tolist()
            for a, b in zip(edges, edges[1:]):
                if b - a > 1:
                    shard = Shard(rows.slice(a, b - a), n_docs, n_words)
                    for i, terms in enumerate(asks.value):
                        ids, scores = best.get(i, (np.zeros(0, np.int64),) * 2)
                        own = shard.best(terms, k, int(scores[-1]) if len(scores) == k else 0)
                        if len(own[0]):
                            best[i] = _keep_best(np.append(ids, own[0]), np.append(scores, own[1]), k)
        yield from in_groups("shard", each)(batches)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.array(list(best), np.int64), [len(x[0]) for x in best.values()])),
            *(pa.array(np.concatenate([x[c] for x in best.values()] or [np.zeros(0, np.int64)])) for c in (0, 1))],
            ["place", "doc_id", "score"])
    return run
