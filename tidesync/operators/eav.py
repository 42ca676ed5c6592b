"""Entity-attribute-value operators: pivot long attribute rows into typed wide rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pivot_max(meta: DataFrame, owner: str, keys: Mapping[str, str],
              key_col: str = "meta_key", value_col: str = "meta_value") -> DataFrame:
    """One row per owner; for each attribute the greatest text value wins, NULLs ignored.

    ``keys`` maps an attribute key to its output column. Rows of other keys are filtered
    before the shuffle (the filter reaches the scan), then one aggregation computes every
    column, so the attribute table is read once however many keys are pivoted.
    """
    rows = meta.where(F.col(key_col).isin(list(keys)))
    return rows.groupBy(owner).agg(*[
        F.max(F.when(F.col(key_col) == k, F.col(value_col))).alias(name) for k, name in keys.items()])


def pivot_last(meta: DataFrame, owner: str, keys: Mapping[str, str], order_col: str,
               key_col: str = "meta_key", value_col: str = "meta_value") -> DataFrame:
    """One row per owner; for each attribute the row with the greatest ``order_col`` wins.

    The winner's value is kept even when it is NULL. Each output column is a struct
    ``(v)``: NULL means the key is missing, ``(NULL)`` means present with a NULL value, so
    callers can apply defaults for missing keys only (see ``unwrap``).
    """
    rows = meta.where(F.col(key_col).isin(list(keys)))
    return rows.groupBy(owner).agg(*[
        F.max_by(F.struct(F.col(value_col).alias("v")),
                 F.when(F.col(key_col) == k, F.col(order_col))).alias(name)
        for k, name in keys.items()])


def unwrap(col: str, default: str | None = None):
    """The value of a ``pivot_last`` column, with ``default`` for a missing key."""
    value = F.col(col).getField("v")
    if default is None:
        return value.alias(col)
    return F.when(F.col(col).isNull(), F.lit(default)).otherwise(value).alias(col)


def attach(entity: DataFrame, attributes: DataFrame, on: str, owner: str) -> DataFrame:
    """Left-join pivoted attributes to their entity (one join however many keys)."""
    return entity.join(attributes.withColumnRenamed(owner, on), on, "left")


def earliest_per_key(posts: DataFrame, postmeta: DataFrame, post_type: str, meta_key: str,
                     group_col: str = "post_author", out: str = "first_start_date") -> DataFrame:
    """Least attribute text per ``group_col`` over posts of one type, whatever their status.

    Text order is binary, which is chronological for ISO dates; "" sorts first.
    """
    values = (postmeta.where((F.col("meta_key") == meta_key) & F.col("meta_value").isNotNull())
              .select(F.col("post_id").alias("ID"), "meta_value"))
    owners = posts.where(F.col("post_type") == post_type).select("ID", group_col)
    return owners.join(values, "ID").groupBy(group_col).agg(F.min("meta_value").alias(out))


def duplicate_keys(meta: DataFrame, table_name: str, owner: str, key_col: str = "meta_key",
                   value_col: str = "meta_value") -> DataFrame:
    """(table_name, owner_id, meta_key, n_rows, n_values) for keys repeated per owner.

    NULL keys form one group; NULL values count as one distinct value. Nearly every key is written
    once, so rows are sorted by key after one shuffle, and only those of repeated keys are aggregated:
    no task holds a hash table with an entry for each attribute row it reads.
    """
    same_key = Window.partitionBy(owner, key_col)
    return (meta.withColumn("n_rows", F.count(F.lit(1)).over(same_key)).where(F.col("n_rows") > 1)
            .groupBy(owner, key_col).agg(
                F.max("n_rows").alias("n_rows"),
                (F.count_distinct(value_col)
                 + F.max(F.col(value_col).isNull()).cast("bigint")).alias("n_values"))
            .select(F.lit(table_name).alias("table_name"), F.col(owner).alias("owner_id"),
                    F.col(key_col).alias("meta_key"), "n_rows", "n_values"))
