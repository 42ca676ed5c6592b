"""Reading the shop's source tables with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import EXPORT_SCHEMAS, SOURCE_KEYS, SOURCE_SCHEMAS

TABLE_SCHEMAS = SOURCE_SCHEMAS | EXPORT_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def _signature(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def files_lacking_columns(spark: SparkSession, files: list[str], columns: list[str]) -> dict[str, list[str]]:
    """The Parquet files without all of ``columns``, each with the names it lacks.

    Spark reads the footers, several files at a time, so any store that it can read will do.
    """
    def lacking(file: str) -> list[str]:
        return sorted(set(columns) - set(spark.read.parquet(unquote(file)).columns))
    with ThreadPoolExecutor(max_workers=16) as pool:
        return {file: names for file, names in zip(files, pool.map(lacking, files)) if names}


class ShopTables:
    """The source tables of one shop snapshot, stored as ``<root>/<prefix><name>.parquet``.

    Every table is read with its declared schema. The merged schema of all its files (read
    from the parquet footers, no data scan) is compared with the declared one first, so a
    column that was renamed or retyped fails the job instead of turning silently into NULLs.
    Where a table has several files, each must hold every column.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", check_schema: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.check_schema = check_schema
        self._checked: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{self.prefix}{name}.parquet"

    def verify(self, name: str) -> None:
        declared = TABLE_SCHEMAS[name]
        try:
            files = self.spark.read.option("mergeSchema", True).parquet(self.path(name))
        except (PySparkException, Py4JJavaError) as exc:
            if "CANNOT_MERGE_SCHEMAS" not in str(exc):
                raise
            raise SchemaMismatch(f"{self.path(name)}: its files have different types") from exc
        if _signature(files.schema) != _signature(declared):
            raise SchemaMismatch(
                f"{self.path(name)}: expected {_signature(declared)}, found {_signature(files.schema)}")
        parts = files.inputFiles()
        if len(parts) > 1 and (lacking := files_lacking_columns(self.spark, parts, declared.fieldNames())):
            raise SchemaMismatch(f"columns missing in {len(lacking)} files, such as {next(iter(lacking.items()))}")
        self._checked.add(name)

    def table(self, name: str) -> DataFrame:
        if self.check_schema and name not in self._checked:
            self.verify(name)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def validate_sources(tables: ShopTables, names: list[str] | None = None) -> DataFrame:
    """Row count, NULL keys and repeated keys of every source table.

    ``repeated_keys`` counts every row whose key value occurs more than once. Each table
    is one aggregation over (key, count) pairs: a partial count per key, then a total.
    """
    parts = []
    for name in names or list(SOURCE_SCHEMAS):
        keys = SOURCE_KEYS[name]
        df = tables.table(name)
        key_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
        # NULL keys are reported as null_keys; they are grouped once here, but only
        # non-NULL keys can repeat.
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("null_key", key_null)
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("null_key"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.coalesce(F.sum(F.when(~F.col("null_key") & (F.col("n") > 1), F.col("n"))), F.lit(0))
            .cast("bigint").alias("repeated_keys"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
