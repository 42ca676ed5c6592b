"""Reading the shop's tables straight from its database, and replay manifests from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import SOURCE_SCHEMAS

MANIFEST_SCHEMA = T.StructType([T.StructField("ID", T.LongType()), T.StructField("order_item_id", T.LongType())])


def read_jdbc_table(spark: SparkSession, url: str, name: str, key: str, lower: int, upper: int,
                    partitions: int, properties: dict[str, str] | None = None,
                    prefix: str = "") -> DataFrame:
    """One source table through JDBC, read in ``partitions`` parallel key ranges.

    ``lower``/``upper`` bound the key column (rows outside still arrive, in the edge
    ranges). Filters and column selections applied later are pushed into each range's
    query; joins are not, so large tables are better read from periodic snapshots.
    The result carries the declared schema.
    """
    df = spark.read.jdbc(url, f"{prefix}{name}", column=key, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    schema = SOURCE_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_manifest(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """A replay manifest of (ID = order id, order_item_id) rows from CSV (with a header)
    or parquet files."""
    if fmt == "csv":
        return spark.read.schema(MANIFEST_SCHEMA).option("header", True).csv(path)
    return spark.read.schema(MANIFEST_SCHEMA).format(fmt).load(path)
