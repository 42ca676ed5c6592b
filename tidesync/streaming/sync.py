"""The change log as a stream: drain, sync and acknowledge micro-batch by micro-batch.

``readStream`` over the log folder -> ``foreachBatch`` -> the same handlers as a batch
cycle -> targets -> acknowledgement of the batch's rows. Progress (which files were
read) lives in the checkpoint; a batch that failed before its commit is replayed on
restart, and because every upsert is recomputed from the source tables and the
acknowledgement is a set of id ranges, a replay changes nothing (at-least-once delivery,
exactly-once effect). Changes that an earlier batch or run left pending, because a
handler failed or the receiving service refused a record, are delivered again at the end
of each run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ..operators.changes import compact, pending
from ..plans.cycle import SyncContext, routed_pending, run_routes, sync_cycle, without_held
from ..schemas import LOG_SCHEMA

#: Changed keys of a micro-batch that one task reads.
KEYS_PER_TASK = 200_000


def log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream of rows with the declared log schema; ``folder`` may also be a single file.

    Written as a pattern, the path matches a file as well as a folder of part files.
    """
    parent, _, name = folder.rstrip("/").rpartition("/")
    folder = f"{parent}/{{{name}}}"
    reader: DataStreamReader = spark.readStream.schema(LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def sync_batch(ctx: SyncContext, batch: DataFrame, batch_id: int,
               after_targets: Callable[[int], None] | None = None) -> None:
    """Sync one micro-batch of log rows and acknowledge the rows of fully synced tables."""
    logged = ctx.log.resolve(batch.select(*LOG_SCHEMA.fieldNames()))
    kept = compact(pending(logged)).persist(StorageLevel.MEMORY_AND_DISK)
    n = kept.count()
    if not n:
        kept.unpersist()
        return
    # Handlers read the keys many times, and a stream leaves them in as many parts as a shuffle can have.
    keys = kept.coalesce(n // KEYS_PER_TASK + 1)
    # A table whose handlers fail stays pending until the end of this or a later run.
    _, done, held = run_routes(ctx, keys, ctx.settings.routes)
    if after_targets is not None:
        after_targets(batch_id)
    if done:
        ctx.log.ack_rows(without_held(logged, held), done)
    kept.unpersist()


def stream_sync(ctx: SyncContext, folder: str, checkpoint_location: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None,
                after_targets: Callable[[int], None] | None = None) -> list[str]:
    """Drain what is available in the log folder, deliver again what is still pending, then stop.

    Returns the errors of handlers that failed again in the end; their changes stay pending for a later run.
    """
    stream = log_stream(ctx.spark, folder, file_glob, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: sync_batch(ctx, df, bid, after_targets))
             .option("checkpointLocation", checkpoint_location)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if not routed_pending(ctx):
        return []
    failed = sync_cycle(ctx).where("status = 'failed'").collect()
    return [f"{row.handler}: {row.error}" for row in failed]
