"""Order-item records and refunds: sale lines, refund lines and their reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import SyncSettings
from ..functions.columns import override_unless_sentinel, to_long, to_money
from ..operators.changes import changed_rows, near_ids
from ..operators.eav import pivot_last, unwrap
from ..operators.iterate import cut
from ..schemas import MONEY, ORDER_ITEM_SCHEMA
from .orders import order_status_label

ITEM_ATTRIBUTES = {
    "_qty": "qty",
    "_line_subtotal": "line_subtotal",
    "_line_total": "line_total",
    "_product_id": "product_id",
    "_variation_id": "variation_id",
    "_refunded_item_id": "refunded_item_id",
}
# Text defaults of the item pivot for attributes a line does not have.
AMOUNT_DEFAULTS = {"qty": "0", "line_subtotal": "0", "line_total": "0"}
ITEM_DEFAULTS = AMOUNT_DEFAULTS | {"product_id": "0"}


def line_items(items: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(order_item_id, order_id) of line items, all or the changed ones."""
    lines = items.where(F.col("order_item_type") == "line_item").select("order_item_id", "order_id")
    return lines if ids is None else changed_rows(lines, "order_item_id", ids)


def item_attributes(lines: DataFrame, itemmeta: DataFrame, defaults: dict | None = None) -> DataFrame:
    """The lines plus their attributes as text; the greatest meta_id per key wins.

    Without ``defaults`` a missing key is NULL. Attribute rows are cut to the given lines
    (semi join) and to the six keys before the pivot's shuffle.
    """
    meta = itemmeta.join(lines.select("order_item_id"), "order_item_id", "left_semi")
    wide = pivot_last(meta, "order_item_id", ITEM_ATTRIBUTES, "meta_id")
    defaults = defaults or {}
    cols = [unwrap(c, defaults.get(c)) for c in ITEM_ATTRIBUTES.values()]
    return lines.join(wide.select("order_item_id", *cols), "order_item_id", "left")


def sale_lines(attrs: DataFrame) -> DataFrame:
    """Lines without a refund link (a NULL link value counts as none)."""
    return attrs.where(F.col("refunded_item_id").isNull())


def refund_lines(attrs: DataFrame) -> DataFrame:
    """Refund lines with the refunded line's id R readable as an integer, q and t."""
    return (attrs.where(F.col("refunded_item_id").isNotNull())
            .select("order_item_id", "order_id",
                    to_long("refunded_item_id").alias("refunded_item_id"),
                    to_money("qty").alias("q"), to_money("line_total").alias("t"))
            .where(F.col("refunded_item_id").isNotNull()))


def build_order_items(items: DataFrame, itemmeta: DataFrame, posts: DataFrame, settings: SyncSettings,
                      ids: DataFrame | None = None) -> DataFrame:
    """One sale-line record per line item whose order post exists (selected ones only
    when ``ids`` is given); refund lines are left to the refund sync. A quantity or amount
    without any attribute row is 0, an unreadable one NULL."""
    lines = line_items(items, ids)
    orders = posts.select(F.col("ID").alias("order_id"), "post_status")
    if ids is not None:
        lines = cut(lines)
        itemmeta = near_ids(itemmeta, "order_item_id", ids)
        orders = cut(near_ids(orders, "order_id", lines.select(F.col("order_id").alias("id"))))
    lines = lines.join(orders, "order_id", "inner")
    attrs = sale_lines(item_attributes(lines, itemmeta, AMOUNT_DEFAULTS))
    out = attrs.select(
        F.col("order_item_id").alias("Order_Item_ID"),
        F.col("order_id").alias("Parent_Order_Number"),
        order_status_label(F.col("post_status")).alias("Order_Item_Status"),
        to_money("qty").alias("Item_Quantity"),
        to_money("line_total").alias("Cost"),
        to_money("line_total").alias("Item_Cost"),
        to_money("line_subtotal").alias("Revenue"),
        override_unless_sentinel("product_id", "variation_id").alias("Original_Product_ID"),
        F.lit(settings.source_text).alias("Source"),
        F.lit(False).alias("Legacy_Flag"),
    )
    return out.select(*ORDER_ITEM_SCHEMA.fieldNames())


def refund_links(items: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """(order_item_id, refunded_item_id) of every refund line in the whole table.

    Only the link attribute is pivoted here: a small slice of the attribute table.
    """
    lines = line_items(items)
    links = itemmeta.where(F.col("meta_key") == "_refunded_item_id")
    wide = pivot_last(links, "order_item_id", {"_refunded_item_id": "refunded_item_id"}, "meta_id")
    return (wide.join(lines.select("order_item_id"), "order_item_id", "left_semi")
            .select("order_item_id", to_long(unwrap("refunded_item_id")).alias("refunded_item_id"))
            .where(F.col("refunded_item_id").isNotNull()))


def refund_totals(attrs: DataFrame) -> DataFrame:
    """(Order_Item_ID, Item_Quantity, Refund_Amount, n_refunds, Order_Item_Status) from one
    pivot of line attributes that holds the refund lines and the refunded lines.

    R's own quantity (0 if R is no line or its quantity is unreadable) plus the sum of the
    refund quantities, and the absolute sum of refund totals (junk counts 0). The sum is a
    partial-then-final aggregate, so a line refunded very often is no hot spot.
    """
    zero = F.lit(0).cast(MONEY)
    per_r = (refund_lines(attrs).groupBy("refunded_item_id")
             .agg(F.sum(F.coalesce("q", zero)).alias("sum_q"), F.sum(F.coalesce("t", zero)).alias("sum_t"),
                  F.count(F.lit(1)).alias("n_refunds")))
    own = attrs.select(F.col("order_item_id").alias("refunded_item_id"), to_money("qty").alias("orig_q"))
    return (per_r.join(own, "refunded_item_id", "left").select(
        F.col("refunded_item_id").alias("Order_Item_ID"),
        (F.coalesce("orig_q", zero) + F.col("sum_q")).cast(MONEY).alias("Item_Quantity"),
        F.abs(F.col("sum_t")).cast(MONEY).alias("Refund_Amount"),
        F.col("n_refunds"),
        F.lit("Refunded").alias("Order_Item_Status")))


def refund_state(items: DataFrame, itemmeta: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Net state of refunded lines, recomputed from every refund line in the source.

    Because it is recomputed from the source, running it twice or over any split of the
    log gives the same rows. Without ``links`` every line is pivoted once. With ``links``
    (all refund links of the refunded lines to recompute) quantities and totals are pivoted
    for the lines they name only.
    """
    if links is None:
        return refund_totals(item_attributes(line_items(items), itemmeta))
    refunded = links.select(F.col("refunded_item_id").alias("id"))
    needed = links.select(F.col("order_item_id").alias("id")).unionByName(refunded)
    attrs = cut(item_attributes(line_items(items, needed), near_ids(itemmeta, "order_item_id", needed)))
    return refund_totals(attrs).join(refunded.select(F.col("id").alias("Order_Item_ID")), "Order_Item_ID", "left_semi")


def affected_links(items: DataFrame, itemmeta: DataFrame, ids: DataFrame) -> DataFrame:
    """All refund links of the refunded lines touched by changed item ids: the id itself, or
    the line a changed refund line points to.

    The links are found once and kept: they are few, but the whole attribute table is read for them.
    """
    links = cut(refund_links(items, itemmeta))
    via_refund = changed_rows(links, "order_item_id", ids).select(F.col("refunded_item_id").alias("id"))
    return cut(changed_rows(links, "refunded_item_id", ids.select("id").unionByName(via_refund)))


def build_refund_patches(items: DataFrame, itemmeta: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(Order_Item_ID, Item_Quantity, Refund_Amount, Order_Item_Status) for refunded lines."""
    links = None if ids is None else affected_links(items, itemmeta, ids)
    return refund_state(items, itemmeta, links).drop("n_refunds")


def target_lookup(refunds: DataFrame, target: DataFrame) -> DataFrame:
    """Refund lines plus the refunded line's record in the target (found, qty, amount)."""
    t = target.select(F.col("Order_Item_ID__c").alias("refunded_item_id"), F.lit(True).alias("found"),
                      F.col("Item_Quantity__c").alias("prior_qty"), F.col("Refund_Amount__c").alias("prior_amount"))
    return refunds.join(t, "refunded_item_id", "left").select(
        "order_item_id", "refunded_item_id", F.coalesce("found", F.lit(False)).alias("found"),
        "prior_qty", "prior_amount")


def with_prior_state(refunds: DataFrame, target: DataFrame, items: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Refund lines plus where their prior state comes from: the target, the batch, or none.

    Adds found, prior_source, prior_qty, prior_amount. The target side is a left join,
    not a request per line.
    """
    t = target.select(F.col("Order_Item_ID__c").alias("refunded_item_id"), F.lit(True).alias("found"),
                      F.col("Item_Quantity__c").alias("t_qty"), F.col("Refund_Amount__c").alias("t_amount"))
    all_items = items.select(F.col("order_item_id").alias("refunded_item_id")).distinct()
    originals = items.select("order_item_id", "order_id").join(
        refunds.select(F.col("refunded_item_id").alias("order_item_id")), "order_item_id", "left_semi")
    orig_qty = item_attributes(originals, itemmeta).select(
        F.col("order_item_id").alias("refunded_item_id"), to_money("qty").alias("b_qty"))
    in_source = all_items.withColumn("in_source", F.lit(True))
    joined = (refunds.join(t, "refunded_item_id", "left")
              .join(in_source, "refunded_item_id", "left")
              .join(orig_qty, "refunded_item_id", "left"))
    found = F.coalesce("found", F.lit(False))
    source = (F.when(found, F.lit("target"))
              .when(F.col("in_source").isNotNull(), F.lit("batch")).otherwise(F.lit("none")))
    return joined.select(
        "order_item_id", "refunded_item_id", "q", "t", found.alias("found"), source.alias("prior_source"),
        F.when(found, F.col("t_qty")).when(F.col("in_source").isNotNull(), F.col("b_qty")).alias("prior_qty"),
        F.when(found, F.col("t_amount")).alias("prior_amount"))


def refund_adjust(prior: DataFrame) -> DataFrame:
    """Per refund line, the patch from that line alone against the prior state.

    Target with an amount: (q + prior_qty, t + prior_amount); target without one, or only
    in the batch: (q + prior_qty, |t|); not found: (q, t).
    """
    src = F.col("prior_source")
    with_amount = (src == "target") & F.col("prior_amount").isNotNull()
    qty = F.when(src == "none", F.col("q")).otherwise(F.col("q") + F.col("prior_qty"))
    amount = (F.when(with_amount, F.col("t") + F.col("prior_amount"))
              .when(src == "none", F.col("t")).otherwise(F.abs("t")))
    return prior.select(
        "order_item_id", "refunded_item_id",
        qty.cast(MONEY).alias("Item_Quantity"), amount.cast(MONEY).alias("Refund_Amount"),
        F.lit("Refunded").alias("Order_Item_Status"))


def reconcile(items: DataFrame, itemmeta: DataFrame, target: DataFrame) -> DataFrame:
    """Items whose target record is missing, orphaned, or disagrees with the source.

    Expected state of a sale line: the refund state when it has refunds, else its own
    quantity and no refund amount. The first matching issue is reported.
    """
    attrs = item_attributes(line_items(items), itemmeta)
    sales = sale_lines(attrs).select(F.col("order_item_id").alias("Order_Item_ID"), to_money("qty").alias("own_qty"))
    state = refund_totals(attrs).select("Order_Item_ID", F.col("Item_Quantity").alias("r_qty"),
                                        F.col("Refund_Amount").alias("r_amount"))
    expected = sales.join(state, "Order_Item_ID", "left").select(
        "Order_Item_ID", F.lit(True).alias("in_source"),
        F.when(F.col("r_qty").isNotNull() | F.col("r_amount").isNotNull(), F.col("r_qty"))
        .otherwise(F.col("own_qty")).alias("expected_qty"),
        F.col("r_amount").alias("expected_refund"))
    tgt = target.select(F.col("Order_Item_ID__c").alias("Order_Item_ID"), F.lit(True).alias("in_target"),
                        F.col("Item_Quantity__c").alias("target_qty"),
                        F.col("Refund_Amount__c").alias("target_refund"))
    both = expected.join(tgt, "Order_Item_ID", "full")
    issue = (F.when(F.col("in_target").isNull(), F.lit("missing_in_target"))
             .when(F.col("in_source").isNull(), F.lit("missing_in_source"))
             .when(~F.col("target_qty").eqNullSafe(F.col("expected_qty")), F.lit("quantity_differs"))
             .when(~F.col("target_refund").eqNullSafe(F.col("expected_refund")), F.lit("refund_differs")))
    return (both.select("Order_Item_ID", issue.alias("issue"), "target_qty", "expected_qty",
                        "target_refund", "expected_refund")
            .where(F.col("issue").isNotNull()))
