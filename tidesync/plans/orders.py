"""Order records: order posts + order attributes + the buying member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ORDER_POST_TYPE, ORDER_STATUS_LABELS, SYNCED_ORDER_STATUSES
from ..functions.columns import clean_money, date_text, iso_datetime, map_codes, to_long
from ..operators.changes import changed_rows, near_ids
from ..operators.eav import pivot_max
from ..operators.iterate import cut
from ..operators.joins import left_join_keyed
from ..schemas import ORDER_SCHEMA

ORDER_ATTRIBUTES = {
    "_transaction_id": "transaction_id",
    "_created_via": "created_via",
    "_payment_method": "payment_method",
    "_order_total": "order_total",
    "_customer_user": "customer_user",
}


def order_status_label(c):
    """Order post status -> CRM label; other statuses (any case or spelling) NULL."""
    return map_codes(c, ORDER_STATUS_LABELS)


def order_posts(posts: DataFrame, synced_only: bool = True) -> DataFrame:
    """Order posts, by default only those in the five synced statuses (exact spelling)."""
    orders = posts.where(F.col("post_type") == ORDER_POST_TYPE)
    if synced_only:
        orders = orders.where(F.col("post_status").isin(list(SYNCED_ORDER_STATUSES)))
    return orders


def order_attributes(orders: DataFrame, postmeta: DataFrame, keys=None) -> DataFrame:
    """The order rows plus one column per attribute: greatest text per key.

    One row per order, with NULL attributes when the order has no attribute rows.
    """
    keys = keys or ORDER_ATTRIBUTES
    meta = postmeta.join(orders.select(F.col("ID").alias("post_id")), "post_id", "left_semi")
    wide = pivot_max(meta, "post_id", keys).withColumnRenamed("post_id", "ID")
    return orders.join(wide, "ID", "left")


def customer_by_user(customers: DataFrame) -> DataFrame:
    """(user_id, Member_ID): one customer per user id (the least customer_id on a repeat)."""
    return (customers.where(F.col("user_id").isNotNull() & (F.col("user_id") != 0))
            .groupBy("user_id").agg(F.min("customer_id").alias("Member_ID")))


def attach_member(orders_with_attrs: DataFrame, customers: DataFrame) -> DataFrame:
    """Add Member_ID through the customer-user attribute text (trimmed, base-10)."""
    # Guests carry user 0: as NULL they stay out of the join, however many they are.
    keyed = orders_with_attrs.withColumn("user_id", F.nullif(to_long("customer_user"), F.lit(0)))
    return left_join_keyed(keyed, customer_by_user(customers), "user_id").drop("user_id")


def build_orders(posts: DataFrame, postmeta: DataFrame, customers: DataFrame,
                 ids: DataFrame | None = None) -> DataFrame:
    """One order record per order post in the five synced statuses (selected ones only
    when ``ids`` is given)."""
    orders = order_posts(posts)
    if ids is not None:
        orders = changed_rows(orders, "ID", ids)
        postmeta = near_ids(postmeta, "post_id", ids)
    orders = orders.select("ID", "post_date", "post_status", "post_excerpt")
    attrs = order_attributes(orders, postmeta)
    if ids is not None:
        attrs = cut(attrs)  # members are attached to orders with and without a user apart: build both once
    out = attach_member(attrs, customers).select(
        F.col("ID").alias("Order_Number"),
        F.col("Member_ID"),
        iso_datetime("post_date").alias("Order_Date"),
        date_text("post_date").alias("Completed_Date"),
        order_status_label(F.col("post_status")).alias("Order_Status"),
        F.col("post_excerpt").alias("Customer_Note"),
        F.col("transaction_id").alias("Transaction_ID"),
        F.col("created_via").alias("Source"),
        F.col("payment_method").alias("Payment_Method"),
        clean_money("order_total").alias("Order_Total_Value"),
    )
    return out.select(*ORDER_SCHEMA.fieldNames())
