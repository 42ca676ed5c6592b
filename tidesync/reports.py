"""Reports over memberships and sales: each takes a SparkSession and the folder of the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import config
from .config import PRODUCT_FACETS, PRODUCT_POST_TYPES, SyncSettings
from .functions.columns import to_long
from .operators import taxonomy
from .operators.eav import pivot_last
from .operators.joins import left_join_keyed
from .plans import items as it
from .plans.orders import attach_member, order_attributes, order_posts
from .sources.shop import ShopTables

EARNING_STATUSES = ("Processing", "Completed")
TOTAL = "decimal(26,2)"


def membership_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each member's memberships joined into unbroken periods, so that lapses and returns show.

    Memberships belong to one period if they share a day or one starts the day after another ends;
    without a readable end a membership never ends, without a readable start it is left out.
    """
    t = ShopTables(spark, root)
    posts = t.posts.where(F.col("post_type") == config.MEMBERSHIP_POST_TYPE).select("ID", "post_author", "post_parent")
    meta = t.postmeta.withColumnRenamed("post_id", "ID").join(posts.select("ID"), "ID", "left_semi")
    dates = pivot_last(meta, "ID", {"_start_date": "start", "_end_date": "end"}, "meta_id")

    def day(c: str):
        text = F.substring(F.col(f"{c}.v"), 1, 10)
        return F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
    never = F.lit("9999-12-31").cast("date")
    known = posts.join(dates.select("ID", day("start").alias("start"), day("end").alias("end")), "ID").where("start is not null")
    # One row per member and first day first: however many memberships there are, days are few.
    days = known.groupBy("post_author", "start").agg(
        F.max(F.greatest("start", F.coalesce("end", never))).alias("end"), F.count(F.lit(1)).alias("n"),
        F.collect_set("post_parent").alias("plans"))
    by_start = Window.partitionBy("post_author").orderBy("start")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.datediff("start", "reached") > 1, F.lit(True)).cast("int")
    periods = (days.withColumn("reached", reached).withColumn("period", F.sum(opens).over(by_start))
               .groupBy("post_author", "period").agg(
                   F.min("start").alias("period_start"), F.nullif(F.max("end"), never).alias("period_end"),
                   F.sum("n").alias("n_memberships"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("plans")))).cast("bigint").alias("n_plans")))
    members = t.wc_customer_lookup.where("user_id is not null").select(
        F.col("user_id").alias("post_author"), F.col("customer_id").alias("Member_ID"))
    return periods.join(members, "post_author").select("Member_ID", "period_start", "period_end", "n_memberships", "n_plans")


def _sales(t: ShopTables) -> DataFrame:
    """Paid sale lines of synced orders with the root of their product, their refund state and its own values."""
    lines = it.build_order_items(t.woocommerce_order_items, t.woocommerce_order_itemmeta, t.posts, SyncSettings())
    lines = lines.where(F.col("Order_Item_Status").isin(*EARNING_STATUSES)).join(
        order_posts(t.posts).select(F.col("ID").alias("Parent_Order_Number")), "Parent_Order_Number", "left_semi")
    refunds = it.refund_state(t.woocommerce_order_items, t.woocommerce_order_itemmeta).select(
        "Order_Item_ID", F.col("Item_Quantity").alias("left_quantity"), "Refund_Amount", F.lit(True).alias("refunded"))
    return lines.withColumn("product_id", to_long("Original_Product_ID")).join(refunds, "Order_Item_ID", "left")


def _roots(t: ShopTables) -> DataFrame:
    return taxonomy.product_root(t.posts, PRODUCT_POST_TYPES).select(F.col("ID").alias("product_id"), "root_id")


def teacher_income(spark: SparkSession, root: str) -> DataFrame:
    """Income per teacher, year and trimester, refunds deducted.

    A line whose product is unknown, or has no teacher or term, counts under NULL there, so the incomes
    add up to all sales less refunds.
    """
    t = ShopTables(spark, root)
    income = F.coalesce("Cost", F.lit(0)) - F.coalesce("Refund_Amount", F.lit(0))
    # Summed by product first: a product sold in every other line joins as one row.
    sold = _sales(t).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.sum(income).alias("income"))
    rel = t.term_relationships
    by_root = left_join_keyed(sold, _roots(t), "product_id")
    teachers = taxonomy.teachers_of(rel, t.term_taxonomy, config.TEACHERS_TERM_ID).select(F.col("object_id").alias("root_id"), "teacher_id")
    facets = taxonomy.facets(t.posts.where(F.col("post_type").isin(*PRODUCT_POST_TYPES)), rel, PRODUCT_FACETS)
    placed = left_join_keyed(left_join_keyed(by_root, teachers, "root_id"),
                             facets.select(F.col("ID").alias("root_id"), "Year", "Trimester"), "root_id")
    names = t.terms.select(F.col("term_id").alias("teacher_id"), F.col("name").alias("teacher"))
    sums = placed.groupBy("teacher_id", "Year", "Trimester").agg(F.sum("n").alias("n_lines"), F.sum("income").cast(TOTAL).alias("income"))
    return left_join_keyed(sums, names, "teacher_id").select("teacher_id", "teacher", "Year", "Trimester", "n_lines", "income")


def class_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Who holds how many paid places in each class, refunds deducted.

    Guests are told apart by their order's e-mail address; those without one share a row per class.
    """
    t = ShopTables(spark, root)
    places = F.coalesce(F.when(F.col("refunded"), F.col("left_quantity")).otherwise(F.col("Item_Quantity")), F.lit(0))
    sold = _sales(t).groupBy("product_id", "Parent_Order_Number").agg(F.sum(places).alias("places"))
    classes = taxonomy.facets(t.posts.where(F.col("post_type").isin(*PRODUCT_POST_TYPES)).select("ID"),
                              t.term_relationships, PRODUCT_FACETS).where("Category = 'Classes'").select(F.col("ID").alias("root_id"))
    sold = sold.join(_roots(t).join(classes, "root_id"), "product_id")
    orders = order_posts(t.posts).select("ID").join(sold.select(F.col("Parent_Order_Number").alias("ID")), "ID", "left_semi")
    buyers = attach_member(order_attributes(orders, t.postmeta, {"_customer_user": "customer_user", "_billing_email": "email"}),
                           t.wc_customer_lookup)
    email = F.when(F.col("Member_ID").isNull(), F.nullif(F.lower(F.trim("email")), F.lit("")))
    held = (sold.join(buyers.select(F.col("ID").alias("Parent_Order_Number"), "Member_ID", email.alias("guest_email")),
                      "Parent_Order_Number")
            .groupBy("root_id", "Member_ID", "guest_email").agg(F.sum("places").cast(TOTAL).alias("places")).where("places > 0"))
    names = t.posts.select(F.col("ID").alias("root_id"), F.col("post_title").alias("Name"))
    return held.join(names, "root_id").select(F.col("root_id").alias("Product_Identifier"), "Name", "Member_ID", "guest_email", "places")
