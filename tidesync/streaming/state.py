"""Stateful views of the log stream kept in the streaming state store.

Both queries aggregate in Spark's state store (checkpointed with the query) and emit
the changed groups of every micro-batch (``update`` mode). Each batch's output is
written once into its own folder; the current view is the latest value per group,
which is also the greatest, because every aggregate here only grows. A replayed batch
writes the same values again and so changes nothing.

No watermark is set: late rows (earlier ``created_at``) must still count, so no state
is ever dropped for lateness.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sync import log_stream


def _parts(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Every batch output written so far (none yet: an empty frame)."""
    try:
        return spark.read.schema(schema).parquet(out_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _run(agg: DataFrame, out_dir: str, checkpoint_location: str) -> None:
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(f"{out_dir}/batch={batch_id}-{uuid.uuid4().hex[:12]}")

    q = (agg.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start())
    q.awaitTermination()


PENDING_BY_KEY = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("trigger_id", T.LongType()), T.StructField("any_insert", T.BooleanType()),
    T.StructField("n_changes", T.LongType())])


def stream_pending_by_key(spark: SparkSession, folder: str, out_dir: str, checkpoint_location: str,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Compacted pending change per (table_name, id), kept up to date as the log streams in."""
    rows = log_stream(spark, folder, file_glob, max_files_per_trigger).where(~F.col("is_processed"))
    agg = rows.groupBy("table_name", "id").agg(
        F.max("trigger_id").alias("trigger_id"),
        F.max(F.col("operation") == "INSERT").alias("any_insert"),
        F.count(F.lit(1)).alias("n_changes"))
    _run(agg, out_dir, checkpoint_location)
    return pending_by_key_view(spark, out_dir)


def pending_by_key_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest state per key from the per-batch outputs."""
    parts = _parts(spark, out_dir, PENDING_BY_KEY)
    return parts.groupBy("table_name", "id").agg(
        F.max("trigger_id").alias("trigger_id"),
        F.when(F.max("any_insert"), F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("operation"),
        F.max("n_changes").alias("n_changes"))


DAILY_BY_ID = T.StructType([
    T.StructField("created_at", T.DateType()), T.StructField("table_name", T.StringType()),
    T.StructField("id", T.LongType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_inserts", T.LongType())])


def stream_daily_changes(spark: SparkSession, folder: str, out_dir: str, checkpoint_location: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Changes per (created_at, table_name): rows, inserts and distinct ids, late rows included.

    Distinct counting is not available on a stream, so the state is kept per
    (day, table, id); the per-day view sums it.
    """
    rows = log_stream(spark, folder, file_glob, max_files_per_trigger)
    agg = rows.groupBy("created_at", "table_name", "id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("operation") == "INSERT").cast("bigint")).alias("n_inserts"))
    _run(agg, out_dir, checkpoint_location)
    return daily_changes_view(spark, out_dir)


def daily_changes_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-day counts from the latest per-(day, table, id) state in the per-batch outputs."""
    parts = _parts(spark, out_dir, DAILY_BY_ID)
    per_id = parts.groupBy("created_at", "table_name", "id").agg(
        F.max("n_rows").alias("n_rows"), F.max("n_inserts").alias("n_inserts"))
    return per_id.groupBy("created_at", "table_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_inserts").alias("n_inserts"),
        F.count(F.lit(1)).alias("distinct_ids"))
