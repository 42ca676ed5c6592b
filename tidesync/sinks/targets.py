"""Keyed targets stored as parquet, dealt into ranges of their key.

A target lives in a folder. Every write goes to a new folder ``<path>/v=<n>-<token>/`` with one
subfolder for each key range it touches, and the append-only ``<path>/_versions/`` table lists, for
each version, the folder that holds each range. A write publishes its version last; no folder is ever
overwritten, so readers and retried jobs always see a complete version, and the folder of a failed
attempt is simply ignored. An upsert of a few keys rewrites their ranges only; all others stay where
earlier versions put them.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS_SCHEMA = "version long, range_keys long, key_range long, folder string"

#: The folder of each key range; an appended range has several.
Ranges = list[tuple[int, str]]


def no_rows(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so that joins with it cost nothing."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


class KeyedTarget:
    """A keyed record set that is upserted by key range.

    Ranges are ``range_keys`` wide, so a range holds at most that many records however large the
    target grows, and new keys of a growing table open new ranges.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str,
                 initial: DataFrame | None = None, range_keys: int = 1_000_000):
        """``initial`` is the state before the first published version (for example an
        export of the records the receiving system already holds). A target keeps the
        ``range_keys`` of its first version."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.initial = initial
        self.range_keys = range_keys
        self._known: tuple[int, Ranges] | None = None
        # Writers in one process publish one at a time.
        self._lock = threading.RLock()

    # -- versions ---------------------------------------------------------------------
    def _versions(self) -> DataFrame:
        try:
            return self.spark.read.schema(VERSIONS_SCHEMA).parquet(f"{self.path}/_versions")
        except AnalysisException:
            return no_rows(self.spark, VERSIONS_SCHEMA)

    def _latest(self) -> tuple[int, Ranges]:
        """The latest version and its ranges. A target has one writer, so the answer is
        remembered after the first read and after each publish."""
        if self._known is None:
            versions = self._versions()
            last = versions.agg(F.max("version")).first()[0]
            rows = versions.where(F.col("version") == last).collect() if last else []
            self.range_keys = rows[0].range_keys if rows else self.range_keys
            self._known = last or 0, [(r.key_range, r.folder) for r in rows if r.folder is not None]
        return self._known

    def version(self) -> int:
        return self._latest()[0]

    def _typed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the target's columns; those they lack are NULL."""
        return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in self.schema.fields])

    def _read(self, ranges: Ranges) -> DataFrame:
        paths = [f"{self.path}/{folder}/key_range={r}" for r, folder in ranges]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else no_rows(self.spark, self.schema)

    def current(self) -> DataFrame:
        """The records of the latest version."""
        version, ranges = self._latest()
        if not version and self.initial is not None:
            return self._typed(self.initial)
        return self._read(ranges)

    def unused_folders(self, keep: int = 2) -> DataFrame:
        """``folder`` of every written range that none of the last ``keep`` versions reads, for a retention
        job to delete. Nothing is deleted here: a running query may still read an older version."""
        versions = self._versions().where("folder is not null").withColumn(
            "folder", F.concat(F.lit(f"{self.path}/"), "folder", F.lit("/key_range="), "key_range"))
        recent = F.col("version") > self.version() - keep
        return versions.select("folder").distinct().join(versions.where(recent).select("folder"), "folder", "left_anti")

    # -- writes -----------------------------------------------------------------------
    def _range(self) -> Column:
        return F.coalesce(F.floor(F.col(self.key) / self.range_keys), F.lit(-1)).cast("bigint")

    def _publish(self, rows: DataFrame, kept: Ranges) -> DataFrame:
        """Write ``rows`` and publish them with the ``kept`` ranges of the version before."""
        version = self._latest()[0] + 1
        folder = f"v={version}-{uuid.uuid4().hex[:12]}"
        # One task writes a range, so it is one file; adaptive execution joins small ranges into one task.
        (self._typed(rows).withColumn("key_range", self._range()).repartition("key_range")
         .write.mode("errorifexists").partitionBy("key_range").parquet(f"{self.path}/{folder}"))
        try:
            new = self.spark.read.parquet(f"{self.path}/{folder}").select(F.col("key_range").cast("long")).distinct().collect()
        except AnalysisException:  # nothing was written
            new = []
        ranges = [*kept, *((r.key_range, folder) for r in new)]
        self.spark.createDataFrame([(version, self.range_keys, *r) for r in ranges or [(None, None)]], VERSIONS_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/_versions")
        self._known = version, ranges
        return self.current()

    def _touched(self, keys: DataFrame) -> tuple[DataFrame, Ranges]:
        """The records of all ranges that ``keys`` fall into, and the other ranges."""
        version, ranges = self._latest()
        if not version:
            return self.current(), []
        # At most one row for each range of the target.
        touched = {r[0] for r in keys.select(self._range()).distinct().collect()}
        return self._read([r for r in ranges if r[0] in touched]), [r for r in ranges if r[0] not in touched]

    def _one_per_key(self, updates: Sequence[DataFrame], order_by: str | None, ignore_nulls: bool) -> DataFrame:
        """One row per key: each column holds the last value supplied for it in a struct, or NULL if none was."""
        for rows in updates:
            unknown = set(rows.columns) - set(self.schema.fieldNames()) - {order_by}
            if unknown:
                raise ValueError(f"columns not in the target: {sorted(unknown)}")
        fields = [f for f in self.schema.fields if f.name != self.key]
        if order_by is not None:
            return self._last_per_key(updates, fields, order_by, ignore_nulls)
        # Keys are unique within each load: one struct per load holds all that it supplies.
        loads = [F.struct(F.lit(True).alias("__given"), *[F.col(f.name).cast(f.dataType).alias(f.name)
                                                          for f in fields if f.name in rows.columns]) for rows in updates]
        together = None
        for i, rows in enumerate(updates):
            part = rows.select(self.key, loads[i].alias(f"__load_{i}"))
            together = part if together is None else together.unionByName(part, allowMissingColumns=True)
        names = [f"__load_{i}" for i in range(len(updates))]
        merged = together.groupBy(self.key).agg(
            *[F.any_value(n, F.lit(True)).alias(n) for n in names],
            F.greatest(F.lit(0), *[F.count(n) for n in names]).alias("__most"))
        error = F.raise_error(F.concat(F.lit("several updates without an order for key "), F.col(self.key).cast("string")))

        def last(f: T.StructField) -> Column:
            given = [F.when(F.col(n)[f.name if ignore_nulls else "__given"].isNotNull(), F.struct(F.col(n)[f.name].alias("value")))
                     for n, rows in zip(names, updates) if f.name in rows.columns]
            return F.coalesce(*reversed(given), F.lit(None).cast(f"struct<value: {f.dataType.simpleString()}>")).alias(f.name)
        return merged.select(F.when(F.col("__most") > 1, error.cast("bigint")).otherwise(F.col(self.key)).alias(self.key),
                             *[last(f) for f in fields])

    def _last_per_key(self, updates: Sequence[DataFrame], fields: list[T.StructField], order_by: str,
                      ignore_nulls: bool) -> DataFrame:
        """``_one_per_key`` where keys repeat within a load: of equal keys the row with the greatest ``order_by`` wins."""
        parts = []
        for load, rows in enumerate(updates):
            def supplied(f: T.StructField) -> Column:
                if f.name not in rows.columns:
                    return F.lit(None).cast(f"struct<value: {f.dataType.simpleString()}>")
                value = F.struct(F.col(f.name).cast(f.dataType).alias("value"))
                return F.when(F.col(f.name).isNotNull(), value) if ignore_nulls else value
            parts.append(rows.select(
                F.col(self.key), F.struct(F.lit(load).alias("load"), F.col(order_by).alias("at")).alias("__order"),
                *[supplied(f).alias(f.name) for f in fields]))
        together = parts[0]
        for part in parts[1:]:
            together = together.unionByName(part)
        return together.groupBy(self.key).agg(
            *[F.max_by(f.name, F.when(F.col(f.name).isNotNull(), F.col("__order"))).alias(f.name) for f in fields])

    def upsert(self, *updates: DataFrame, order_by: str | None = None, ignore_nulls: bool = False) -> DataFrame:
        """Upsert and publish one new version; returns the new state.

        Each of ``updates`` may supply other columns. A supplied column overwrites the target's (with NULL
        too, unless ``ignore_nulls``), columns no update supplies keep their values, and new keys get NULL
        there. Where several supply a column of one key, the later one wins. Keys may repeat within one
        of them only with ``order_by``, a column of every update: for each column the row with the
        greatest value there wins; without it a repeated key fails the write. The same updates twice give
        the same state.
        """
        with self._lock:
            new = self._one_per_key(updates, order_by, ignore_nulls).persist(StorageLevel.MEMORY_AND_DISK)
            old, kept = self._touched(new)
            names = [f.name for f in self.schema.fields if f.name != self.key]
            both = old.join(new.select(self.key, *[F.col(c).alias(f"__new_{c}") for c in names]), self.key, "full")
            rows = both.select(self.key, *[F.when(F.col(f"__new_{c}").isNotNull(), F.col(f"__new_{c}.value"))
                                           .otherwise(F.col(c)).alias(c) for c in names])
            state = self._publish(rows, kept)
            new.unpersist()
            return state

    def remove(self, keys: DataFrame) -> DataFrame:
        """Publish the target without the records that ``keys`` (the key column) name; returns the new state."""
        with self._lock:
            old, kept = self._touched(keys)
            return self._publish(old.join(keys.select(self.key), self.key, "left_anti"), kept)

    def append(self, rows: DataFrame) -> DataFrame:
        """Add rows without matching keys and publish the new version; no stored record is rewritten."""
        with self._lock:
            version, ranges = self._latest()
            if not version:
                rows = self.current().unionByName(self._typed(rows))
            return self._publish(rows, ranges)

    def seed(self, rows: DataFrame, *patches: DataFrame) -> DataFrame:
        """Publish ``rows``, with ``patches`` upserted into them, as the whole state (initial load or full rebuild)."""
        with self._lock:
            if patches:
                new = self._one_per_key([rows, *patches], None, False)
                rows = new.select(self.key, *[F.col(f"{f.name}.value").alias(f.name) for f in self.schema.fields
                                              if f.name != self.key])
            return self._publish(rows, [])
