"""Jobs that keep the CRM's records right where the change log can't: edits nothing logs, and deletions."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.columns import plain_letters, split_full_name
from .jobs import requeue_keys, workspace
from .operators.eav import pivot_last
from .operators.iterate import cut
from .plans.items import item_attributes, line_items, sale_lines
from .plans.orders import order_posts
from .sinks.targets import KeyedTarget
from .sources.shop import TABLE_SCHEMAS, ShopTables

CONTACT_EDITS = {"billing_phone": "phone", "billing_address_1": "street", "shipping_address_1": "other_street",
                 "billing_address_2": "landmark", "shipping_address_2": "other_landmark"}


def crm_target(spark: SparkSession, tables: ShopTables, name: str, folder: str) -> KeyedTarget:
    """The CRM's records as a target that starts from their export."""
    schema = TABLE_SCHEMAS[name]
    return KeyedTarget(spark, f"{folder.rstrip('/')}/{name}", schema, schema.fieldNames()[0], initial=getattr(tables, name))


def sync_contact_edits(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring edits of phone and address, which the change log lacks, to the CRM's members; returns all members.

    The latest edit of an attribute wins, even a blank one. Each field is an update of its own, so a member
    whose address was never edited keeps it; all of them are merged in one new version.
    """
    t = ShopTables(spark, root)
    members = t.wc_customer_lookup.where("user_id is not null").select("user_id", F.col("customer_id").alias("Member_ID__c"))
    edits = members.join(pivot_last(t.usermeta, "user_id", CONTACT_EDITS, "umeta_id"), "user_id")

    def update(field: str, *sources: str) -> DataFrame:
        values = [F.when(F.trim(F.col(f"{c}.v")) != "", F.col(f"{c}.v")) for c in sources]
        edited = F.coalesce(*(F.col(c) for c in sources)).isNotNull()
        return edits.where(edited).select("Member_ID__c", F.coalesce(*values).alias(field))
    return crm_target(spark, t, "crm_members", folder or workspace(spark, "sync_contact_edits")).upsert(
        update("Primary_Phone__c", "phone"), update("Street__c", "street", "other_street"),
        update("Landmark__c", "landmark", "other_landmark"))


def prune_targets(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Remove CRM members, orders and order items whose source is gone or no longer synced.

    Items of removed orders go with them; orders of removed members stay, without their member. Writes the
    three targets under ``folder`` and returns the removed records with the reason, 'source' or 'parent'.
    """
    t = ShopTables(spark, root)
    folder = folder or workspace(spark, "prune_targets")
    members, orders, items = (crm_target(spark, t, f"crm_{name}", folder) for name in ("members", "orders", "order_items"))

    # What the full syncs would build records for.
    sources = ((members, "member", t.wc_customer_lookup.select("customer_id")), (orders, "order", order_posts(t.posts).select("ID")),
               (items, "order_item", sale_lines(item_attributes(line_items(t.woocommerce_order_items), t.woocommerce_order_itemmeta))
                .select("order_item_id")))
    removed = cut(reduce(DataFrame.unionByName, [
        target.current().join(source.toDF(target.key), target.key, "left_anti")
        .select(F.lit(name).alias("object"), F.col(target.key).alias("record_id"), F.lit("source").alias("reason"))
        for target, name, source in sources]))

    def keys(name: str, column: str) -> DataFrame:
        return removed.where(F.col("object") == name).select(F.col("record_id").alias(column))
    orphans = (items.current().join(keys("order", "Parent_Order_Number__c"), "Parent_Order_Number__c", "left_semi")
               .join(keys("order_item", "Order_Item_ID__c"), "Order_Item_ID__c", "left_anti")
               .select(F.lit("order_item").alias("object"), F.col("Order_Item_ID__c").alias("record_id"), F.lit("parent").alias("reason")))
    removed = cut(removed.unionByName(orphans))
    memberless = orders.current().join(keys("member", "Member_ID__c"), "Member_ID__c", "left_semi").select(
        "Order_Number__c", F.lit(None).cast("bigint").alias("Member_ID__c"))
    orders.upsert(memberless)
    for target, name, _ in sources:
        target.remove(keys(name, target.key))
    return removed


def requeue_named_members(spark: SparkSession, root: str, names: DataFrame, run_date: _dt.date | None = None,
                          log_dir: str | None = None) -> DataFrame:
    """Re-sync members from a typed list of full names, whatever their case and accents.

    ``names`` has a column ``typed_name``. Returns one row per different name: ``status`` is 'found' if one
    customer has it, 'unknown' or 'ambiguous' if none or several do, 'invalid' for less than two words; and
    the ``customer_ids``. An UPDATE is enqueued for each found customer; the others are left to a person.
    """
    typed = names.select("typed_name").distinct().withColumn("parts", split_full_name("typed_name"))
    asked = typed.where("parts.valid").select("typed_name", plain_letters("parts.first").alias("first"),
                                              plain_letters("parts.last").alias("last"))
    people = ShopTables(spark, root).wc_customer_lookup.select(
        "customer_id", plain_letters("first_name").alias("first"), plain_letters("last_name").alias("last"))
    matches = asked.join(people, ["first", "last"]).groupBy("typed_name").agg(
        F.array_sort(F.collect_list("customer_id")).alias("ids"))
    ids = F.coalesce("ids", F.array().cast("array<bigint>"))
    status = (F.when(~F.col("parts.valid"), "invalid").when(F.size(ids) == 0, "unknown")
              .when(F.size(ids) == 1, "found").otherwise("ambiguous"))
    result = cut(typed.join(matches, "typed_name", "left").select("typed_name", status.alias("status"), ids.alias("customer_ids")))
    found = result.where("status = 'found'").select(F.col("customer_ids")[0].alias("id"))
    requeue_keys(spark, root, found, run_date=run_date, log_dir=log_dir)
    return result
