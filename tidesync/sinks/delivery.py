"""Delivering records to a receiving service in bounded chunks, and text payloads.

Chunks are cut inside each partition, in the order rows arrive there: no global sort,
no window over all rows, no shuffle. The number of partitions delivering at once bounds
the load on the receiver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import csv_line

# Chunk ids are partition * CHUNK_ID_STRIDE + chunk number within the partition.
CHUNK_ID_STRIDE = 1 << 31
#: Tasks that deliver at once unless a caller says otherwise.
DELIVERY_TASKS = 16

RESULT_FIELDS = [T.StructField("chunk_id", T.LongType()), T.StructField("status", T.StringType()),
                 T.StructField("error", T.StringType())]


def chunk_batches(df: DataFrame, chunk_size: int = 500) -> DataFrame:
    """Add ``chunk_id``: rows of a partition cut into runs of at most ``chunk_size``.

    ``monotonically_increasing_id`` holds the partition index in its upper bits and the
    row's position in the partition in its lower 33 bits, so the chunk is computed per
    row without moving any data.
    """
    pos = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (df.withColumn("__mid", F.monotonically_increasing_id())
            .withColumn("chunk_id", F.shiftright(F.col("__mid"), 33) * F.lit(CHUNK_ID_STRIDE)
                        + F.floor(pos / F.lit(chunk_size)).cast("bigint"))
            .drop("__mid"))


Sender = Callable[[pd.DataFrame], pd.DataFrame]


def deliver(records: DataFrame, send: Sender, key: str, chunk_size: int = 500,
            parallelism: int = DELIVERY_TASKS) -> DataFrame:
    """Send records in chunks of at most ``chunk_size``; one result row per record.

    ``send(chunk)`` gets a pandas frame of records and returns a frame with the columns
    ``key``, ``status`` ('accepted' or 'rejected') and ``error`` (NULL when accepted).
    At most ``parallelism`` partitions deliver at once. The records are repartitioned
    (round robin) rather than coalesced, so the work that produces them keeps its full
    parallelism and only the delivery itself is bounded. A retried task sends its chunks
    again, so ``send`` must be idempotent (an upsert by external key is); the result
    still holds each record once.
    """
    records = records.repartition(parallelism)
    key_field = records.schema[key]
    out_schema = T.StructType([key_field] + RESULT_FIELDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        seq = 0
        pending = []
        rows = 0

        def flush(frames):
            nonlocal seq
            chunk = pd.concat(frames, ignore_index=True)
            res = send(chunk)
            res = res[[key, "status", "error"]].copy()
            res.insert(1, "chunk_id", part * CHUNK_ID_STRIDE + seq)
            seq += 1
            return res

        for batch in batches:
            start = 0
            while start < len(batch):
                take = min(chunk_size - rows, len(batch) - start)
                pending.append(batch.iloc[start:start + take])
                rows += take
                start += take
                if rows == chunk_size:
                    yield flush(pending)
                    pending, rows = [], 0
        if rows:
            yield flush(pending)

    return records.mapInPandas(run, out_schema)


def load_records(records: DataFrame, send: Sender, key: str, out_dir: str, chunk_size: int = 500,
                 parallelism: int = DELIVERY_TASKS) -> DataFrame:
    """Deliver records and keep the rejected ones, with their error, in a reject table.

    Writes ``<out_dir>/results`` (one row per record) and ``<out_dir>/rejects`` (the
    rejected records with chunk and error). The results are written once and read back,
    so both tables come from one delivery.
    """
    results_path = f"{out_dir.rstrip('/')}/results"
    reject_path = f"{out_dir.rstrip('/')}/rejects"
    deliver(records, send, key, chunk_size, parallelism).write.mode("errorifexists").parquet(results_path)
    results = records.sparkSession.read.parquet(results_path)
    rejected = records.join(results.where(F.col("status") != "accepted").select(key, "chunk_id", "error"), key)
    rejected.write.mode("errorifexists").parquet(reject_path)
    return results


def load_summary(results: DataFrame, object_name: str) -> DataFrame:
    """(object, sent, accepted, rejected) over per-record load results."""
    return results.agg(
        F.lit(object_name).alias("object"),
        F.count(F.lit(1)).alias("sent"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") != "accepted").alias("rejected"))


def csv_lines(df: DataFrame, key: str) -> DataFrame:
    """(key, line): each record's CSV line, fields in column order, RFC 4180 quoting."""
    return df.select(F.col(key), csv_line(df.columns).alias("line"))


def write_csv(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write CSV files with a header line, NULL as an empty field and no trimming."""
    (df.write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("quote", '"')
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", line_sep)
     .csv(path))
