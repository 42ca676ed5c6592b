"""Packing token ids into training sequences of a fixed length, with bounded memory.

Every partition keeps a few open windows. A document's full windows leave at once; its rest goes
to the open window that it fills best. When it fits into none, the fullest window is topped up
with the head of the rest and leaves, so no sequence that leaves has padding. What is still open
at the end of a partition is merged there, and the last partial windows of all partitions are
packed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import in_slices, stored
from .tokens import encoder, with_end

_PIECES = "doc_id long, start long, doc_tokens long, ids array<int>, sequence_id long, offset long, open boolean"
#: A writer holds a whole row group in memory.
_LAYOUT = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
_SECOND = 1 << 62  # sequences of the second pass


class Windows:
    """The open windows of one partition. Pieces are ``(doc_id, start, doc_tokens, ids)``."""

    def __init__(self, length: int, limit: int, first_sequence: int):
        self.length, self.limit, self.sequence = length, limit, first_sequence
        self.windows: list[tuple[int, list]] = []  # free room and pieces
        self.done: list[tuple] = []

    def leave(self, pieces: list, still_open: bool = False) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            self.done.append((doc, start, total, ids, self.sequence, offset, still_open))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc: int | None, start: int, total: int, ids: np.ndarray) -> None:
        while len(ids) >= self.length:
            self.leave([(doc, start, total, ids[:self.length])])
            start, ids = start + self.length, ids[self.length:]
        while len(ids):
            fits = [(free, i) for i, (free, _) in enumerate(self.windows) if free >= len(ids)]
            if fits:
                free, i = min(fits)
                pieces = self.windows[i][1]
            elif len(self.windows) < self.limit:
                free, i, pieces = self.length, len(self.windows), []
                self.windows.append((free, pieces))
            else:
                free, i = min((free, i) for i, (free, _) in enumerate(self.windows))
                pieces = self.windows[i][1]
            take = min(free, len(ids))
            pieces.append((doc, start, total, ids[:take].copy()))  # a view would keep its whole batch in memory
            start, ids = start + take, ids[take:]
            if take == free:
                self.leave(pieces)
                del self.windows[i]
            else:
                self.windows[i] = (free - take, pieces)

    def merge(self) -> list:
        """Fill the open windows up with each other; returns the pieces of the only one that stays partial."""
        pieces = [p for _, own in sorted(self.windows, key=lambda w: w[0]) for p in own]
        self.windows, self.limit = [], 1
        for piece in pieces:
            self.add(piece[0], piece[1], piece[2], piece[3])
        return self.windows.pop()[1] if self.windows else []

    def split(self, pieces: list) -> None:
        """Let pieces leave as sequences whose lengths are powers of two, which need no padding."""
        left = sum(len(p[3]) for p in pieces)
        while left:
            room, own = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc, start, total, ids = pieces.pop(0)
                own.append((doc, start, total, ids[:room]))
                if len(ids) > room:
                    pieces.insert(0, (doc, start + room, total, ids[room:]))
                room -= len(own[-1][3])
            self.leave(own)

    def take(self) -> pa.RecordBatch:
        """The pieces that left since the last call."""
        rows, self.done = self.done, []
        ends = np.concatenate([[0], np.cumsum([len(r[3]) for r in rows])]).astype(np.int32)
        ids = np.concatenate([r[3] for r in rows]) if rows else np.zeros(0, np.int32)
        plain = [pa.array([r[i] for r in rows], kind) for i, kind in
                 ((0, pa.int64()), (1, pa.int64()), (2, pa.int64()), (4, pa.int64()), (5, pa.int64()), (6, pa.bool_()))]
        return pa.RecordBatch.from_arrays(
            [*plain[:3], pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32())), *plain[3:]],
            ["doc_id", "start", "doc_tokens", "ids", "sequence_id", "offset", "open"])


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, windows: int = 32,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole documents, each followed by ``end_id``, into sequences of at most ``length`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it), ``doc_tokens``
    (of the whole document), ``ids``, ``sequence_id`` and ``offset`` in that sequence. Every id is
    in exactly one piece. All sequences are full but for a few at the very end, whose lengths are
    powers of two. A NULL or empty text is its end id alone; rows that share a doc_id, or have
    none, are packed each on its own. Other columns are not read.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Windows(length, windows, TaskContext.get().partitionId() << 36)
        for batch in in_slices(batches, most=1 << 20):
            pa.default_memory_pool().release_unused()  # else what earlier batches took stays with the worker
            ids, firsts = with_end(*encoder(tokenizer).encode(batch.column(1)), end_id)
            for doc, a, b in zip(batch.column(0).to_pylist(), firsts[:-1].tolist(), firsts[1:].tolist()):
                own.add(doc, 0, b - a, ids[a:b])
            yield own.take()
        if last := own.merge():
            own.leave(last, still_open=True)
        yield own.take()

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Windows(length, windows, _SECOND + (TaskContext.get().partitionId() << 36))
        for batch in batches:
            ids = batch.column("ids")
            values, firsts = ids.values.to_numpy(), ids.offsets.to_numpy()
            for i, (doc, start, total) in enumerate(zip(*(batch.column(c).to_pylist() for c in
                                                          ("doc_id", "start", "doc_tokens")))):
                own.add(doc, start, total, values[firsts[i]:firsts[i + 1]])
            yield own.take()
        own.split(own.merge())
        yield own.take()

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    pieces = stored(texts.mapInArrow(first, _PIECES), "packed", **_LAYOUT)
    # At most one partial window for each partition: a task merges those of 256.
    rest = pieces.where("open")
    rest = rest.coalesce(max(1, texts.rdd.getNumPartitions() // 256)).mapInArrow(second, _PIECES)
    return pieces.where("not open").unionByName(rest).drop("open")
