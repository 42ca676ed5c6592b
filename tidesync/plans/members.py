"""Member records: customer row + user attributes + membership posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import (ACTIVE_MEMBERSHIP_STATUS, MEMBERSHIP_POST_TYPE, NO_PLAN_LABEL, PLAN_LABELS,
                      US_STATE_NAMES, SyncSettings)
from ..functions.columns import first_present, map_codes
from ..operators.changes import changed_rows, near_ids
from ..operators.iterate import cut
from ..operators.joins import left_join_keyed
from ..operators.eav import earliest_per_key, pivot_last, unwrap
from ..schemas import MEMBER_SCHEMA

USER_ATTRIBUTES = {
    "billing_phone": "billing_phone",
    "billing_address_1": "billing_address_1",
    "billing_address_2": "billing_address_2",
    "shipping_address_1": "shipping_address_1",
    "shipping_address_2": "shipping_address_2",
}


def state_name(c):
    """Two-letter upper-case US code -> state name; anything else NULL."""
    return map_codes(c, US_STATE_NAMES)


def plan_label(c):
    """Plan id -> plan label; unknown ids NULL."""
    return map_codes(c, PLAN_LABELS)


def user_attributes(usermeta: DataFrame) -> DataFrame:
    """(user_id, billing_phone, ..., shipping_address_2); the greatest umeta_id per key wins."""
    wide = pivot_last(usermeta, "user_id", USER_ATTRIBUTES, "umeta_id")
    return wide.select("user_id", *[unwrap(c) for c in USER_ATTRIBUTES.values()])


def street_and_landmark(attrs: DataFrame, *keep: str) -> DataFrame:
    """(user_id, *keep, Street, Landmark): billing values, falling back to shipping ones."""
    return attrs.select(
        "user_id", *keep,
        first_present("billing_address_1", "shipping_address_1").alias("Street"),
        first_present("billing_address_2", "shipping_address_2").alias("Landmark"),
    )


def active_memberships(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """(post_author, active_id, Plan, Membership_Expiration) from the greatest-ID active post."""
    active = (posts.where(F.col("post_status") == ACTIVE_MEMBERSHIP_STATUS)
              .groupBy("post_author")
              .agg(F.max("ID").alias("active_id"), F.max_by("post_parent", "ID").alias("plan_id")))
    end_rows = (postmeta.where(F.col("meta_key") == "_end_date")
                .join(active.select(F.col("active_id").alias("post_id")), "post_id", "left_semi"))
    end_date = (pivot_last(end_rows, "post_id", {"_end_date": "end"}, "meta_id")
                .select(F.col("post_id").alias("active_id"), unwrap("end")))
    return (active.join(end_date, "active_id", "left")
            .select("post_author", "active_id", plan_label(F.col("plan_id")).alias("Plan"),
                    F.col("end").alias("Membership_Expiration")))


def build_members(customers: DataFrame, usermeta: DataFrame, posts: DataFrame, postmeta: DataFrame,
                  settings: SyncSettings, ids: DataFrame | None = None) -> DataFrame:
    """One member record per selected customer (all customers when ``ids`` is None).

    With ``ids`` every side table is read once and cut down to the selected users as it is
    read, so an incremental run shuffles and keeps rows of changed members only.
    """
    c = customers if ids is None else cut(changed_rows(customers, "customer_id", ids))
    if ids is not None:
        users = c.select(F.col("user_id").alias("id"))
        usermeta = near_ids(usermeta, "user_id", users)
        # Only memberships and active posts matter; the shop's admin wrote most of the others.
        posts = posts.where((F.col("post_type") == MEMBERSHIP_POST_TYPE)
                            | (F.col("post_status") == ACTIVE_MEMBERSHIP_STATUS))
        posts = cut(near_ids(posts, "post_author", users).select("ID", "post_author", "post_parent", "post_status", "post_type"))
        dates = postmeta.where(F.col("meta_key").isin("_start_date", "_end_date"))
        postmeta = cut(near_ids(dates, "post_id", posts.select(F.col("ID").alias("id"))))

    attrs = user_attributes(usermeta)
    address = street_and_landmark(attrs, "billing_phone")
    active = active_memberships(posts, postmeta).withColumnRenamed("post_author", "user_id")
    since = earliest_per_key(posts, postmeta, MEMBERSHIP_POST_TYPE, "_start_date",
                             out="Member_Since").withColumnRenamed("post_author", "user_id")

    per_user = address.join(active, "user_id", "full").join(since, "user_id", "full")
    joined = left_join_keyed(c, per_user, "user_id")
    guest = F.col("user_id").isNull()
    out = joined.select(
        F.col("customer_id").alias("Member_ID"),
        F.col("first_name").alias("First_Name"),
        F.col("last_name").alias("Last_Name"),
        F.col("email").alias("Email"),
        F.col("city").alias("City"),
        F.col("postcode").alias("Zipcode"),
        state_name(F.col("state")).alias("State"),
        F.when(~guest, F.col("billing_phone")).alias("Primary_Phone"),
        F.when(~guest, F.col("Street")).alias("Street"),
        F.when(~guest, F.col("Landmark")).alias("Landmark"),
        F.when(F.col("active_id").isNull(), F.lit(NO_PLAN_LABEL)).otherwise(F.col("Plan")).alias("Plan"),
        F.col("Membership_Expiration"),
        F.col("Member_Since"),
        F.lit("Active").alias("Member_Status"),
        F.lit(settings.source_text).alias("Source"),
    )
    return out.select(*MEMBER_SCHEMA.fieldNames())

