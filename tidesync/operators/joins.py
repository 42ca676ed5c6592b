"""Join helpers that stay safe under skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import plain_letters


def left_join_keyed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` with NULL-key rows kept out of the shuffle.

    A shuffle join sends every NULL key to one partition; when a third of the rows have
    no key (guest customers, orders without a customer) that partition becomes the
    straggler. NULL keys can never match, so they bypass the join and get NULL columns.
    """
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.where(F.col(key).isNull()).select(
        *left.columns,
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key])
    return matched.unionByName(unmatched)


def match_names(people: DataFrame, pairs: DataFrame | None, first: str = "first_name",
                last: str = "last_name", ignore_accents: bool = False) -> DataFrame:
    """Rows of ``people`` whose (first, last) equal some pair ignoring case.

    Both sides are lower-cased with Unicode case mapping; accents and spaces still matter,
    unless ``ignore_accents``, which also ignores spaces at either end. ``pairs`` has columns
    ``first`` and ``last``; None or no pairs keeps every row. The pairs are a semi-join side,
    so people are never duplicated.
    """
    if pairs is None:
        return people
    plain = plain_letters if ignore_accents else F.lower
    keys = pairs.select(plain(F.col("first")).alias("__f"), plain(F.col("last")).alias("__l")).distinct()
    cond = (plain(people[first]) == keys["__f"]) & (plain(people[last]) == keys["__l"])
    matched = people.join(keys, cond, "left_semi")
    return people if pairs.isEmpty() else matched
