"""Backfill of the first membership start date, for all or named members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import MEMBERSHIP_POST_TYPE
from ..operators.eav import earliest_per_key
from ..operators.joins import match_names

PAIR_SCHEMA = T.StructType([T.StructField("first", T.StringType()), T.StructField("last", T.StringType())])


class InvalidName(ValueError):
    """A full-name argument without white space between first and last name."""


def name_pairs(spark: SparkSession, names: list[str]) -> DataFrame:
    """Full-name arguments -> (first, last), split at the first run of white space."""
    pairs = []
    bad = []
    for raw in names:
        parts = raw.strip(" \t\r\n").split(None, 1)
        if len(parts) != 2:
            bad.append(raw)
        else:
            pairs.append((parts[0], parts[1]))
    if bad:
        raise InvalidName(f"expected 'first last', got {bad!r}")
    return spark.createDataFrame(pairs, PAIR_SCHEMA)


def member_since_patch(spark: SparkSession, customers: DataFrame, posts: DataFrame, postmeta: DataFrame,
                       names: list[str] | None = None) -> DataFrame:
    """(Member_ID, Member_Since): least membership start text per selected customer."""
    pairs = None if names is None else name_pairs(spark, names)
    selected = match_names(customers, pairs).where(F.col("user_id").isNotNull())
    users = selected.select(F.col("user_id").alias("post_author"))
    own_posts = posts.where(F.col("post_type") == MEMBERSHIP_POST_TYPE).join(users, "post_author", "left_semi")
    own_meta = postmeta.join(own_posts.select(F.col("ID").alias("post_id")), "post_id", "left_semi")
    since = earliest_per_key(own_posts, own_meta, MEMBERSHIP_POST_TYPE, "_start_date", out="Member_Since")
    return (selected.join(since.withColumnRenamed("post_author", "user_id"), "user_id", "inner")
            .select(F.col("customer_id").alias("Member_ID"), "Member_Since"))
