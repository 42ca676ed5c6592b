"""The change log as a read-only base table plus append-only additions and acknowledgements.

The base log (filled by the shop database) is never rewritten. Append-only tables under a
state folder record what the sync adds:

* ``appended/``: log rows enqueued by capture, re-enqueue and reject handling,
  partitioned by ``table_name`` so pending reads prune by table;
* ``acks/``: ``(table_name, hwm, enqueued)`` marks: every row of that table with
  ``trigger_id <= hwm`` is processed (written by batch cycles);
* ``acked_ranges/``: ranges of ``trigger_id`` acknowledged by streaming micro-batches, and where
  refused records keep some rows pending. Ranges that touch are joined as they come in, so what
  is stored grows with the gaps between them and not with the log, and acknowledging the rows of
  a replayed batch again changes nothing;
* ``rejects/``: records a receiving service refused, with its reason.

The database goes on counting where it stood, so its later rows may get numbers that
enqueued rows already have. Acknowledgements therefore name which of the two they mean
(``enqueued``), and acknowledging only up to the sequence that was read means later
arrivals stay pending.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..operators.changes import as_log, log_rows
from ..schemas import LOG_SCHEMA
from .targets import KeyedTarget, no_rows

ACK_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("hwm", T.LongType()),
                           T.StructField("enqueued", T.BooleanType())])
#: Acknowledged ranges are kept by blocks of this many ids, so that a log row meets the few ranges of its block.
ACK_BLOCK = 10_000
ACKED_SCHEMA = T.StructType([
    T.StructField("block", T.LongType()),
    T.StructField("ranges", T.ArrayType(T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("enqueued", T.BooleanType()),
        T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])))])
REJECT_SCHEMA = T.StructType([T.StructField("target", T.StringType()), T.StructField("record_id", T.LongType()),
                              T.StructField("error", T.StringType()), T.StructField("rejected_on", T.DateType())])


def _block() -> Column:
    return F.floor(F.col("trigger_id") / ACK_BLOCK).alias("block")


def joined_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """The ranges (``first`` to ``last``) of equal ``keys``, those that touch or overlap joined into one."""
    earlier = Window.partitionBy(*keys).orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.withColumn("__apart", F.when(F.col("first") > before + 1, 1).otherwise(0))
    return (apart.withColumn("__run", F.sum("__apart").over(earlier)).groupBy(*keys, "__run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("__run"))


def id_ranges(rows: DataFrame, *keys: str) -> DataFrame:
    """Ranges (``first`` to ``last``) that hold exactly the ``trigger_id``s of ``rows``, for each value of ``keys``.

    64 neighbouring ids are gathered as the bits of one number before anything is shuffled, so an
    unbroken log leaves one range for each of them; ``joined_ranges`` joins those.
    """
    held = rows.groupBy(*keys, F.floor(F.col("trigger_id") / 64).alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(pmod(trigger_id, 64)))")).alias("__bits"),
        F.min("trigger_id").alias("first"), F.max("trigger_id").alias("last"))
    unbroken = F.bit_count("__bits") == F.col("last") - F.col("first") + 1
    single = F.filter(F.sequence("first", "last"), lambda i: F.getbit("__bits", F.pmod(i, F.lit(64)).cast("int")) == 1)
    return held.select(*keys, F.inline(
        F.when(unbroken, F.array(F.struct("first", "last")))
        .otherwise(F.transform(single, lambda i: F.struct(i.alias("first"), i.alias("last"))))))


class ChangeLog:
    """A read-only base log plus this sync's appended rows and acknowledgements."""

    def __init__(self, spark: SparkSession, base: DataFrame, state_dir: str):
        self.spark = spark
        self.base = base
        self.state_dir = state_dir.rstrip("/")
        self.acked = KeyedTarget(spark, f"{self.state_dir}/acked_ranges", ACKED_SCHEMA, "block", range_keys=10_000)
        # Appends read the current greatest sequence; concurrent appenders take turns.
        self._lock = threading.Lock()

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.state_dir}/{name}")
        except AnalysisException:
            return no_rows(self.spark, schema)

    def appended(self) -> DataFrame:
        return as_log(self._read("appended", LOG_SCHEMA))

    def raw(self) -> DataFrame:
        """Base rows plus appended rows, with their stored flags."""
        return as_log(self.base).unionByName(self.appended())

    def rows(self) -> DataFrame:
        """The log with ``is_processed`` after every recorded acknowledgement."""
        return self.tracked().select(*LOG_SCHEMA.fieldNames())

    def tracked(self) -> DataFrame:
        """``rows()`` with a column ``enqueued``: false for the database's rows, true for this sync's own."""
        return self.resolve(as_log(self.base), False).unionByName(self.resolve(self.appended(), True))

    def resolve(self, log: DataFrame, enqueued: bool = False) -> DataFrame:
        """``log`` rows, all of the database or all enqueued, with ``is_processed`` after every acknowledgement."""
        same = F.coalesce("enqueued", F.lit(False)) == F.lit(enqueued)
        # One row per acknowledged table (marks are only written for routed tables), so the
        # broadcast is bounded; a shuffle join on table_name would put a whole table's log
        # rows into one partition.
        marks = F.broadcast(self._read("acks", ACK_SCHEMA).where(same).groupBy("table_name")
                            .agg(F.max("hwm").alias("__hwm")))
        log = log.join(marks, "table_name", "left").withColumn("block", _block()).join(self.acked.current(), "block", "left")
        acked = F.exists("ranges", lambda r: (r["table_name"] == F.col("table_name")) & (r["enqueued"] == F.lit(enqueued))
                         & F.col("trigger_id").between(r["first"], r["last"]))
        processed = (F.col("is_processed") | F.coalesce(F.col("trigger_id") <= F.col("__hwm"), F.lit(False))
                     | F.coalesce(acked, F.lit(False)))
        return log.withColumn("is_processed", processed).select(*LOG_SCHEMA.fieldNames(), F.lit(enqueued).alias("enqueued"))

    # -- writes -------------------------------------------------------------------------
    def enqueue(self, keys: DataFrame, table_name: str | Column, operation: str, run_date: _dt.date) -> DataFrame:
        """Append one pending row per row of ``keys`` (column ``id``); return the new rows.

        New trigger ids are distinct and above every id already in the log.
        """
        with self._lock:
            base_id = F.lit(self.raw().agg(F.max("trigger_id")).first()[0] or 0).cast("bigint")
            return self.append(log_rows(keys, table_name, operation, run_date, base_id))

    def enqueue_manifest(self, manifest: DataFrame, run_date: _dt.date) -> DataFrame:
        """Replay a manifest of ``(ID, order_item_id)``: one INSERT per distinct order
        (table ``posts``) and one per manifest row (table ``woocommerce_order_items``)."""
        orders = manifest.select(F.col("ID").alias("id"), F.lit("posts").alias("table_name")).distinct()
        item_rows = manifest.select(F.col("order_item_id").alias("id"),
                                    F.lit("woocommerce_order_items").alias("table_name"))
        return self.enqueue(orders.unionByName(item_rows), F.col("table_name"), "INSERT", run_date)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append prepared log rows (written once into a new folder, then read back)."""
        folder = f"{self.state_dir}/appended/batch={uuid.uuid4().hex[:12]}"
        as_log(rows).write.mode("errorifexists").partitionBy("table_name").parquet(folder)
        return as_log(self.spark.read.schema(LOG_SCHEMA).parquet(folder))

    def ack_through(self, tables: list[str], hwm: int | None, enqueued_hwm: int | None = None) -> None:
        """Mark rows of ``tables`` processed: the database's up to ``hwm``, enqueued ones up to ``enqueued_hwm``."""
        marks = [(t, int(last), own) for t in tables for last, own in ((hwm, False), (enqueued_hwm, True))
                 if last is not None]
        if not marks:
            return
        self.spark.createDataFrame(marks, ACK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.state_dir}/acks")

    def ack_rows(self, rows: DataFrame, tables: list[str]) -> None:
        """Mark those of ``rows`` (of ``tracked()``) that belong to ``tables`` processed.

        Pass the rows of other tables along: an id names one row only, so a range may run over theirs.
        It never runs over an id that is not among ``rows``; a row logged late stays pending.
        """
        ids = rows.where("trigger_id is not null").select(_block(), "enqueued", "trigger_id")
        new = joined_ranges(id_ranges(ids, "block", "enqueued"), "block", "enqueued").withColumn("table_name", F.explode(F.lit(tables))) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        with self._lock:
            held = self.acked.current().join(new.select("block").distinct(), "block", "left_semi")
            ranges = joined_ranges(held.select("block", F.inline("ranges")).unionByName(new), "block", "table_name", "enqueued")
            self.acked.upsert(ranges.groupBy("block").agg(
                F.collect_list(F.struct("table_name", "enqueued", "first", "last")).alias("ranges")))
        new.unpersist()

    # -- refused records ----------------------------------------------------------------
    def rejects(self) -> DataFrame:
        """Every refusal of a record: its target, its key there, the reason and the run date."""
        return self._read("rejects", REJECT_SCHEMA)

    def add_rejects(self, refused: DataFrame, target: str, run_date: _dt.date) -> None:
        """Keep refused records (``id``, ``error``) of a target."""
        rows = refused.select(F.lit(target).alias("target"), F.col("id").cast("bigint").alias("record_id"), "error",
                              F.lit(run_date).cast("date").alias("rejected_on"))
        rows.write.mode("errorifexists").parquet(f"{self.state_dir}/rejects/batch={uuid.uuid4().hex[:12]}")


def move_old_rows(log: KeyedTarget, source: DataFrame, archive: str, cutoff: _dt.date) -> DataFrame:
    """Move processed rows dated before ``cutoff`` from ``log`` to the archive table; returns what remains.

    ``log`` is the shortened copy of ``source`` (log rows with their present flags) that syncs read. Rows
    that ``source`` gained since the last run, and flags that changed, come into the log first. Only
    the ranges of ``trigger_id`` that change are rewritten. The archive is written before rows leave
    the log. A run that ended in between leaves rows in both, which the next run takes out of the
    log without archiving them again.
    """
    columns = LOG_SCHEMA.fieldNames()
    try:
        done = log.spark.read.schema(LOG_SCHEMA).parquet(archive).select("trigger_id")
    except AnalysisException:  # no archive yet
        done = log.spark.createDataFrame([], "trigger_id long")
    if log.version():
        held = log.current().select("trigger_id", "is_processed")
        log.upsert(source.select(columns).join(done, "trigger_id", "left_anti").join(
            held, ["trigger_id", "is_processed"], "left_anti"))
    old = F.coalesce(F.col("is_processed") & (F.col("created_at") < F.lit(cutoff)), F.lit(False))
    moved = log.current().where(old)
    if not moved.isEmpty():
        moved.join(done, "trigger_id", "left_anti").select(columns).write.mode("append").parquet(archive)
        log.remove(moved.select("trigger_id"))
    return log.current()
