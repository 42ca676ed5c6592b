"""Token-id files: documents in id order as Parquet list columns, and reading them back.

Ids take dictionary pages (two bytes an id or less before compression); where a column chunk has
too many distinct values the second format version falls back to delta encoding. Row groups and
pages are kept small enough for their statistics and indexes to select documents, and the counts
are columns of their own, so they can be read without touching any id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import in_slices
from .tokens import encoder, with_end

_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
_LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Encode whole texts, append ``end_id`` to each and write them in ascending document order.

    Documents are dealt out by ranges of their id before they are encoded, so file names follow
    the order too. A NULL or empty text is the end id alone; rows without an id come first, and
    rows that share one keep no order among themselves. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in in_slices(batches):
            ids, firsts = with_end(*encoder(tokenizer).encode(batch.column(1)), end_id)
            counts = np.diff(firsts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(counts), part, np.int32)), pa.array(start + firsts[:-1]),
                 pa.array(counts), pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(ids, pa.int32()))],
                ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
            start += int(firsts[-1])
    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _SCHEMA).write.options(**_LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``.

    Only columns that are used are read; without ``ids`` that is a few bytes per document.
    """
    files = spark.read.schema(_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.max(F.col("start_in_part") + F.col("n_tokens")).alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file written, so one task and a broadcast are enough.
    offsets = F.broadcast(parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before")))
    return files.join(offsets, "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")
