"""Runnable jobs: each takes a SparkSession and the folder holding the shop's tables.

Every job reads the source tables with their declared schemas and returns a lazy
DataFrame; jobs with side effects (targets, acknowledgements, appended log rows, text
files) write into a fresh workspace folder under the session's ``spark.checkpoint.dir``
(or the ``workspace`` argument) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import config
from .config import PRODUCT_FACETS, PRODUCT_POST_TYPES, SyncSettings
from .functions.columns import clean_money, date_text, iso_datetime, override_unless_sentinel, time_text
from .functions.records import blank_nulls as render_blank, dates_to_text as render_dates, json_records as render_json
from .operators import changes as ch
from .operators import eav, taxonomy
from .operators.iterate import checkpoint_dir, cut
from .operators.joins import left_join_keyed
from .plans import items as it
from .plans.cycle import HANDLERS, SyncContext, rekey_membership_posts, sync_cycle as run_cycle
from .plans.cycle import sync_until_drained as run_until_drained
from .plans.drift import MISSING_IN_SOURCE, field_differences
from .plans.members import build_members, state_name, plan_label, street_and_landmark, user_attributes
from .plans.orders import ORDER_ATTRIBUTES, attach_member, build_orders, order_attributes, order_posts, order_status_label
from .plans.products import build_products, build_teachers
from .schemas import LOG_SCHEMA, MEMBER_SCHEMA, ORDER_ITEM_SCHEMA, ORDER_SCHEMA, TARGETS
from .sinks.changelog import ChangeLog, move_old_rows
from .sinks.delivery import chunk_batches as cut_chunks, csv_lines, write_csv
from .sinks.targets import KeyedTarget
from .sources.shop import ShopTables, validate_sources as check_sources
from .streaming import state as stream_state
from .streaming.sync import stream_sync as run_stream_sync


def workspace(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new folder for one run's outputs, under ``root`` or the checkpoint directory."""
    base = (root or checkpoint_dir(spark)).rstrip("/")
    return f"{base}/tidesync-runs/{name}-{uuid.uuid4().hex[:12]}"


def context(spark: SparkSession, root: str, name: str, settings: SyncSettings | None = None,
            work: str | None = None) -> SyncContext:
    """A sync context over the tables in ``root`` with its own log state and targets folder."""
    tables = ShopTables(spark, root)
    work = work or workspace(spark, name)
    return SyncContext(spark, tables, ChangeLog(spark, tables.trigger_table, f"{work}/log"),
                       f"{work}/targets", settings or SyncSettings())


# -- attribute pivots -----------------------------------------------------------------

def eav_pivot_max(spark: SparkSession, root: str) -> DataFrame:
    """Order attributes as one wide row per order post; the greatest text wins per key."""
    t = ShopTables(spark, root)
    orders = order_posts(t.posts, synced_only=False).select("ID")
    return order_attributes(orders, t.postmeta, ORDER_ATTRIBUTES).select(
        "ID", "transaction_id", "created_via", "payment_method", "order_total", "customer_user")


def eav_pivot_last(spark: SparkSession, root: str) -> DataFrame:
    """Line-item attributes as one wide row per line; the latest written row wins, with text defaults."""
    t = ShopTables(spark, root)
    wide = it.item_attributes(it.line_items(t.woocommerce_order_items), t.woocommerce_order_itemmeta,
                              it.ITEM_DEFAULTS)
    return wide.select("order_item_id", *it.ITEM_ATTRIBUTES.values())


def earliest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """First membership start text per member, across all memberships whatever their status."""
    t = ShopTables(spark, root)
    return eav.earliest_per_key(t.posts, t.postmeta, config.MEMBERSHIP_POST_TYPE, "_start_date")


def join_via_attribute(spark: SparkSession, root: str) -> DataFrame:
    """The customer of each order, reached through the order's customer-user attribute text."""
    t = ShopTables(spark, root)
    orders = order_posts(t.posts, synced_only=False).select("ID")
    attrs = order_attributes(orders, t.postmeta, {"_customer_user": "customer_user"})
    return attach_member(attrs, t.wc_customer_lookup).select("ID", "customer_user", "Member_ID")


def duplicate_meta_keys(spark: SparkSession, root: str) -> DataFrame:
    """Attribute keys written more than once for one owner, which the pivots must resolve."""
    t = ShopTables(spark, root)
    return (eav.duplicate_keys(t.usermeta, "usermeta", "user_id")
            .unionByName(eav.duplicate_keys(t.postmeta, "postmeta", "post_id"))
            .unionByName(eav.duplicate_keys(t.woocommerce_order_itemmeta, "woocommerce_order_itemmeta",
                                            "order_item_id")))


# -- taxonomy -------------------------------------------------------------------------

def product_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each object's distinct tag names, code-point sorted and joined with ';'."""
    t = ShopTables(spark, root)
    return taxonomy.tags(t.term_relationships, t.term_taxonomy, t.terms)


def product_teacher(spark: SparkSession, root: str) -> DataFrame:
    """Each object's least teacher term among its terms directly under the teachers term."""
    t = ShopTables(spark, root)
    return taxonomy.teachers_of(t.term_relationships, t.term_taxonomy, config.TEACHERS_TERM_ID)


def taxonomy_facets(spark: SparkSession, root: str) -> DataFrame:
    """Category, weekday, trimester and year labels of each product from its own terms."""
    t = ShopTables(spark, root)
    products = t.posts.where(F.col("post_type").isin(list(PRODUCT_POST_TYPES))).select("ID")
    return taxonomy.facets(products, t.term_relationships, PRODUCT_FACETS)


def inherit_from_parent(spark: SparkSession, root: str) -> DataFrame:
    """Teacher and tags of each product, taken from the parent product for a variation."""
    t = ShopTables(spark, root)
    products = t.posts.where(F.col("post_type").isin(list(PRODUCT_POST_TYPES)))
    rel = t.term_relationships
    inherited = taxonomy.inherit_from_parent(
        products, taxonomy.teachers_of(rel, t.term_taxonomy, config.TEACHERS_TERM_ID),
        taxonomy.tags(rel, t.term_taxonomy, t.terms))
    return inherited.select("ID", "source_id", "teacher_id", "Tags")


def taxonomy_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every ancestor of every taxonomy term, at the least number of parent links."""
    t = ShopTables(spark, root)
    return taxonomy.ancestors(t.term_taxonomy).select(
        "term_id", "ancestor_id", F.col("depth").cast("int").alias("depth"))


def teacher_descendants(spark: SparkSession, root: str) -> DataFrame:
    """Teachers at any depth below the teachers term."""
    t = ShopTables(spark, root)
    return taxonomy.descendants_of(t.term_taxonomy, t.terms, config.TEACHERS_TERM_ID)


def product_root(spark: SparkSession, root: str) -> DataFrame:
    """The root post of each product or variation by parent links; NULL on a cycle."""
    t = ShopTables(spark, root)
    return taxonomy.product_root(t.posts, PRODUCT_POST_TYPES)


# -- change log -----------------------------------------------------------------------

def pending_changes(spark: SparkSession, root: str, table_name: str = "wc_customer_lookup") -> DataFrame:
    """Unprocessed log rows of one source table."""
    t = ShopTables(spark, root)
    return ch.pending(t.trigger_table, table_name)


def compact_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pending log rows compacted to one change per table and key."""
    t = ShopTables(spark, root)
    return ch.compact(ch.pending(t.trigger_table)).select(
        "table_name", "id", "trigger_id", "created_at", "operation", "n_changes")


def route_changes(spark: SparkSession, root: str) -> DataFrame:
    """Compacted pending changes fanned out to the handlers that process them."""
    t = ShopTables(spark, root)
    return ch.route(ch.compact(ch.pending(t.trigger_table)))


def rekey_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose membership posts have pending changes."""
    t = ShopTables(spark, root)
    ids = ch.ids_for(ch.pending(t.trigger_table), "posts")
    return rekey_membership_posts(ids, t.posts, t.wc_customer_lookup).select(F.col("id").alias("customer_id"))


def ack_changes(spark: SparkSession, root: str, hwm: int | None = None,
                tables: list[str] | None = None) -> DataFrame:
    """Acknowledge handled tables up to ``hwm`` (default: greatest sequence minus 1000)."""
    t = ShopTables(spark, root)
    log = ChangeLog(spark, t.trigger_table, f"{workspace(spark, 'ack_changes')}/log")
    if hwm is None:
        hwm = int(log.raw().agg(F.max("trigger_id")).first()[0] or 0) - 1000
    log.ack_through(list(config.ROUTES) if tables is None else tables, hwm)
    return log.rows().select("trigger_id", "is_processed")


def unrouted_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pending changes of tables no handler reads, which would otherwise wait unnoticed."""
    t = ShopTables(spark, root)
    return ch.unrouted(t.trigger_table)


def dangling_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pending log rows whose key no longer exists in the table they name."""
    t = ShopTables(spark, root)
    keys = (t.wc_customer_lookup.select(F.lit("wc_customer_lookup").alias("table_name"), F.col("customer_id").alias("id"))
            .unionByName(t.posts.select(F.lit("posts").alias("table_name"), F.col("ID").alias("id")))
            .unionByName(t.woocommerce_order_items.select(F.lit("woocommerce_order_items").alias("table_name"),
                                                          F.col("order_item_id").alias("id")))
            .unionByName(t.term_taxonomy.select(F.lit("term_taxonomy").alias("table_name"),
                                                F.col("term_id").alias("id"))))
    pend = ch.pending(t.trigger_table, list(config.ROUTES))
    # Each key is looked up once, however often it was logged.
    gone = pend.select("table_name", "id").distinct().join(keys, ["table_name", "id"], "left_anti")
    return pend.join(gone, ["table_name", "id"], "left_semi").select("trigger_id", "table_name", "id", "operation")


def archive_log(spark: SparkSession, root: str, cutoff: _dt.date = _dt.date(2026, 1, 1),
                folder: str | None = None, log_dir: str | None = None) -> DataFrame:
    """Move processed log rows dated before ``cutoff`` into an archive; returns the log that remains.

    ``folder`` keeps the shortened log and the archive between runs. With ``log_dir``, the state folder of
    a sync, rows that it acknowledged count as processed. A sync that reads the result as the base of its
    ``ChangeLog`` no longer reads archived rows.
    """
    folder = folder or workspace(spark, "archive_log")
    rows = ShopTables(spark, root).trigger_table
    rows = ChangeLog(spark, rows, log_dir).resolve(rows).select(LOG_SCHEMA.fieldNames()) if log_dir else rows
    log = KeyedTarget(spark, f"{folder}/log", LOG_SCHEMA, "trigger_id", initial=rows)
    return move_old_rows(log, rows, f"{folder}/archive", cutoff)


def requeue_keys(spark: SparkSession, root: str, ids: DataFrame, table_name: str = "wc_customer_lookup",
                 run_date: _dt.date | None = None, log_dir: str | None = None) -> DataFrame:
    """Enqueue one UPDATE for each distinct id of ``ids`` (column ``id``); returns the new log rows."""
    log = ChangeLog(spark, ShopTables(spark, root).trigger_table, log_dir or f"{workspace(spark, 'requeue_keys')}/log")
    return log.enqueue(ids.select("id").distinct(), table_name, "UPDATE", run_date or SyncSettings().run_date)


def requeue_manifest(spark: SparkSession, root: str, manifest: DataFrame, run_date: _dt.date | None = None,
                     log_dir: str | None = None) -> DataFrame:
    """Enqueue the orders and order items of a manifest (ID, order_item_id); returns the new log rows."""
    log = ChangeLog(spark, ShopTables(spark, root).trigger_table,
                    log_dir or f"{workspace(spark, 'requeue_manifest')}/log")
    return log.enqueue_manifest(manifest, run_date or SyncSettings().run_date)


def requeue_drift(spark: SparkSession, root: str, run_date: _dt.date | None = None,
                  log_dir: str | None = None) -> DataFrame:
    """Enqueue every member, order and order item whose CRM record is missing or stale."""
    drifted = [(member_target_diff(spark, root), "Member_ID", "wc_customer_lookup"),
               (order_target_diff(spark, root), "Order_Number", "posts"),
               (reconcile_order_items(spark, root), "Order_Item_ID", "woocommerce_order_items")]
    keys = [found.where(F.col("issue") != MISSING_IN_SOURCE)
            .select(F.col(key).alias("id"), F.lit(table).alias("table_name")).distinct() for found, key, table in drifted]
    log = ChangeLog(spark, ShopTables(spark, root).trigger_table, log_dir or f"{workspace(spark, 'requeue_drift')}/log")
    return log.enqueue(keys[0].unionByName(keys[1]).unionByName(keys[2]), F.col("table_name"), "UPDATE",
                       run_date or SyncSettings().run_date)


def change_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Pending backlog per table and log day, to watch for stuck syncs."""
    t = ShopTables(spark, root)
    return ch.pending(t.trigger_table).groupBy("table_name", "created_at").agg(
        F.count(F.lit(1)).alias("pending_rows"), F.count_distinct("id").alias("distinct_ids"),
        F.min("trigger_id").alias("first_trigger_id"))


def sync_lag(spark: SparkSession, root: str, run_date: _dt.date | None = None) -> DataFrame:
    """Per routed table with pending changes: pending rows, the oldest pending log day and
    its age in days at ``run_date`` (default today), to alert on a stuck handler."""
    t = ShopTables(spark, root)
    day = run_date or SyncSettings().run_date
    return (ch.pending(t.trigger_table, list(config.ROUTES)).groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("pending_rows"), F.min("created_at").alias("oldest_created_at"))
            .withColumn("lag_days", F.datediff(F.lit(day), F.col("oldest_created_at")).cast("int")))


def churn_top_keys(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` most logged keys; a distributed top-k (partial counts, then take-ordered)."""
    t = ShopTables(spark, root)
    counts = t.trigger_table.groupBy("table_name", "id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("is_processed")).alias("n_pending"))
    order = [F.col("n_rows").desc(), F.col("table_name").asc(), F.col("id").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "table_name", "id", "n_rows", "n_pending")


def approx_changed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct changed keys per table and month, for capacity planning."""
    t = ShopTables(spark, root)
    return (t.trigger_table.groupBy("table_name", F.trunc("created_at", "month").alias("month"))
            .agg(F.approx_count_distinct("id", 0.01).cast("double").alias("est_distinct_ids"),
                 F.count(F.lit(1)).alias("n_rows")))


# -- scalar renderings ----------------------------------------------------------------

def state_names(spark: SparkSession, root: str) -> DataFrame:
    """Full US state names for exact upper-case state codes."""
    t = ShopTables(spark, root)
    return t.wc_customer_lookup.select("customer_id", "state", state_name(F.col("state")).alias("state_name"))


def plan_labels(spark: SparkSession, root: str) -> DataFrame:
    """Plan label of each membership post."""
    t = ShopTables(spark, root)
    return (t.posts.where(F.col("post_type") == config.MEMBERSHIP_POST_TYPE)
            .select("ID", "post_parent", plan_label(F.col("post_parent")).alias("Plan")))


def order_status_labels(spark: SparkSession, root: str) -> DataFrame:
    """The CRM's order status of each order post; NULL for statuses that are not synced."""
    t = ShopTables(spark, root)
    return order_posts(t.posts, synced_only=False).select(
        "ID", "post_status", order_status_label(F.col("post_status")).alias("Order_Status"))


def first_present(spark: SparkSession, root: str) -> DataFrame:
    """Street and landmark of each member: billing values, falling back to shipping ones."""
    t = ShopTables(spark, root)
    customers = t.wc_customer_lookup.where(F.col("user_id").isNotNull()).select("customer_id", "user_id")
    um = t.usermeta.join(customers.select("user_id"), "user_id", "left_semi")
    address = street_and_landmark(user_attributes(um))
    return customers.join(address, "user_id", "left").select("customer_id", "Street", "Landmark")


def clean_money_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order totals stored as text, parsed into bounded two-place decimals."""
    t = ShopTables(spark, root)
    orders = order_posts(t.posts, synced_only=False).select("ID")
    raw = order_attributes(orders, t.postmeta, {"_order_total": "raw"})
    return raw.select("ID", "raw", clean_money("raw").alias("Order_Total_Value"))


def format_datetimes(spark: SparkSession, root: str) -> DataFrame:
    """Date, time-of-day and ISO renderings of order and product post dates."""
    t = ShopTables(spark, root)
    return (t.posts.where(F.col("post_type").isin([config.ORDER_POST_TYPE, *PRODUCT_POST_TYPES]))
            .select("ID", date_text("post_date").alias("date_text"),
                    time_text("post_date").alias("time_text"),
                    iso_datetime("post_date").alias("iso_text")))


def override_unless_sentinel_ids(spark: SparkSession, root: str) -> DataFrame:
    """Product id of each line: the variation unless it is "0" or missing."""
    t = ShopTables(spark, root)
    wide = it.item_attributes(it.line_items(t.woocommerce_order_items), t.woocommerce_order_itemmeta)
    return wide.select("order_item_id",
                       override_unless_sentinel("product_id", "variation_id").alias("Original_Product_ID"))


def dates_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Customer dates rendered as yyyy-MM-dd text, also inside a struct and a list."""
    t = ShopTables(spark, root)
    c = t.wc_customer_lookup
    record = c.select(
        "customer_id", F.col("date_registered").alias("registered"),
        F.struct(F.col("date_last_active").alias("last_active"), "email").alias("activity"),
        F.array("date_registered", "date_last_active").alias("dates"))
    return render_dates(record)


# -- full rebuilds --------------------------------------------------------------------

def _members_all(t: ShopTables, settings: SyncSettings) -> DataFrame:
    return build_members(t.wc_customer_lookup, t.usermeta, t.posts, t.postmeta, settings)


def _orders_all(t: ShopTables) -> DataFrame:
    return build_orders(t.posts, t.postmeta, t.wc_customer_lookup)


def _items_all(t: ShopTables, settings: SyncSettings) -> DataFrame:
    return it.build_order_items(t.woocommerce_order_items, t.woocommerce_order_itemmeta, t.posts, settings)


def _products_all(t: ShopTables, settings: SyncSettings) -> DataFrame:
    return build_products(t.posts, t.wc_product_meta_lookup, t.term_relationships, t.term_taxonomy, t.terms,
                          settings)


def _target(spark: SparkSession, targets_dir: str, name: str) -> KeyedTarget:
    schema, key = TARGETS[name]
    return KeyedTarget(spark, f"{targets_dir.rstrip('/')}/{name}", schema, key)


def _seed(spark: SparkSession, name: str, target: str, records: DataFrame,
          targets_dir: str | None = None) -> DataFrame:
    """Publish ``records`` as a new snapshot of ``target`` and return it as written.

    Target columns the records do not carry (the item target's refund amount) are NULL.
    """
    schema, _ = TARGETS[target]
    full = records.select(*[F.col(f.name) if f.name in records.columns
                            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return _target(spark, targets_dir or workspace(spark, name), target).seed(full).select(*records.columns)


def rebuild_targets(spark: SparkSession, root: str, settings: SyncSettings | None = None,
                    targets_dir: str | None = None) -> DataFrame:
    """Fill all five targets from the whole source; returns their sizes and broken references.

    (object, records, broken_links): how many records of a target name a member, order, teacher or
    parent product that the rebuilt targets lack. Such records are kept.
    """
    t, settings = ShopTables(spark, root), settings or SyncSettings()
    folder = targets_dir or workspace(spark, "rebuild_targets")
    full_sync_members(spark, root, settings, folder)
    full_sync_orders(spark, root, folder)
    full_sync_order_items(spark, root, settings, folder)
    full_sync_products(spark, root, settings, folder)
    _seed(spark, "rebuild_targets", "teachers", build_teachers(t.term_taxonomy, t.terms, settings), folder)
    now = {name: _target(spark, folder, name).current() for name in TARGETS}

    def linked(records: DataFrame, column: str, target: str, link: Column) -> DataFrame:
        """Add whether the reference ``link`` is broken; rows without one stay out of the join."""
        there = now[target].select(F.col(TARGETS[target][1]).alias("__link"), F.lit(True).alias("__there"))
        joined = left_join_keyed(records.withColumn("__link", link), there, "__link")
        return joined.withColumn(column, F.col("__link").isNotNull() & F.col("__there").isNull()).drop("__link", "__there")
    none = F.lit(False)
    products = linked(now["products"].select("Id", "Post_Parent"), "no_teacher", "teachers", F.col("Id"))
    products = linked(products, "no_parent", "products", F.nullif(F.col("Post_Parent"), F.lit(0)))
    checked = {
        "member": now["members"].select(none.alias("broken")),
        "order": linked(now["orders"].select("Member_ID"), "broken", "members", F.col("Member_ID")),
        "product": products.withColumn("broken", F.col("no_teacher") | F.col("no_parent")),
        "teacher": now["teachers"].select(none.alias("broken")),
        "order_item": linked(now["order_items"].select("Parent_Order_Number"), "broken", "orders",
                             F.col("Parent_Order_Number")),
    }
    return reduce(DataFrame.unionByName, [
        records.agg(F.lit(name).alias("object"), F.count(F.lit(1)).alias("records"),
                    F.count_if("broken").alias("broken_links")) for name, records in checked.items()])


def full_sync_members(spark: SparkSession, root: str, settings: SyncSettings | None = None,
                      targets_dir: str | None = None) -> DataFrame:
    """Member record of every customer, published as a new member snapshot."""
    records = _members_all(ShopTables(spark, root), settings or SyncSettings())
    return _seed(spark, "full_sync_members", "members", records, targets_dir)


def full_sync_orders(spark: SparkSession, root: str, targets_dir: str | None = None) -> DataFrame:
    """Order record of every order post in a synced status, published as a new snapshot."""
    return _seed(spark, "full_sync_orders", "orders", _orders_all(ShopTables(spark, root)), targets_dir)


def full_sync_order_items(spark: SparkSession, root: str, settings: SyncSettings | None = None,
                          targets_dir: str | None = None) -> DataFrame:
    """Sale-line record of every line item, published as a new item snapshot with its refunds applied.

    Returns the records as they were before the refunds.
    """
    t = ShopTables(spark, root)
    targets_dir = targets_dir or workspace(spark, "full_sync_order_items")
    records = _items_all(t, settings or SyncSettings())
    _target(spark, targets_dir, "order_items").seed(
        records, it.build_refund_patches(t.woocommerce_order_items, t.woocommerce_order_itemmeta))
    return records


def full_sync_products(spark: SparkSession, root: str, settings: SyncSettings | None = None,
                       targets_dir: str | None = None) -> DataFrame:
    """Product record of every product and variation, stock included, as a new snapshot."""
    records = _products_all(ShopTables(spark, root), settings or SyncSettings())
    return _seed(spark, "full_sync_products", "products", records, targets_dir)


def blank_nulls(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """Member records with every value as text and NULL as "", for a text sink."""
    return render_blank(_members_all(ShopTables(spark, root), settings or SyncSettings()))


def csv_payload(spark: SparkSession, root: str, settings: SyncSettings | None = None,
                out: str | None = None) -> DataFrame:
    """CSV line per member record; also writes the CSV files (header, LF line ends)."""
    members = _members_all(ShopTables(spark, root), settings or SyncSettings())
    write_csv(members, out or f"{workspace(spark, 'csv_payload')}/members_csv")
    return csv_lines(members, "Member_ID")


def json_records(spark: SparkSession, root: str) -> DataFrame:
    """Order records as JSON objects, decimals as text and NULL members kept."""
    return render_json(_orders_all(ShopTables(spark, root)), "Order_Number")


def chunk_batches(spark: SparkSession, root: str, chunk_size: int = config.DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Order items cut into delivery chunks of at most ``chunk_size`` without a global order."""
    t = ShopTables(spark, root)
    return cut_chunks(t.woocommerce_order_items.select("order_item_id"), chunk_size)


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """n and approximate p50/p90/p99 of cleaned totals per status (rank error <= n/10000)."""
    orders = _orders_all(ShopTables(spark, root)).where(F.col("Order_Total_Value").isNotNull())
    q = F.percentile_approx("Order_Total_Value", [0.5, 0.9, 0.99], 10000)
    return (orders.groupBy("Order_Status").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("Order_Status", "n", *[F.col("q")[i].cast("decimal(16,2)").alias(name)
                                           for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_top_products(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products above ``share`` of all quantity sold.

    Per-product totals are an exact partial-then-final aggregate (a hot product is
    pre-aggregated on the map side), compared with the grand total as a scalar subquery.
    """
    lines = _items_all(ShopTables(spark, root), SyncSettings())
    qty = F.coalesce(F.col("Item_Quantity"), F.lit(0).cast("decimal(16,2)"))
    per = lines.groupBy(F.col("Original_Product_ID").alias("product_id")).agg(F.sum(qty).alias("q"))
    total = lines.select(F.sum(qty)).scalar()
    return per.where(F.col("q") > total * F.lit(share)).select(
        "product_id", F.col("q").cast("double").alias("est_quantity"))


def monthly_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Synced orders per month and status: count, orders with a total, and the summed
    cleaned total (the revenue the CRM shows), from the full order rebuild."""
    orders = _orders_all(ShopTables(spark, root))
    return (orders.groupBy(F.substring("Completed_Date", 1, 7).alias("month"), "Order_Status")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count("Order_Total_Value").alias("n_with_total"),
                 F.sum("Order_Total_Value").cast("decimal(20,2)").alias("total_value")))


def members_by_plan(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """Member records per plan label (Guest for members without an active membership)."""
    members = _members_all(ShopTables(spark, root), settings or SyncSettings())
    return members.groupBy("Plan").agg(F.count(F.lit(1)).alias("n_members"),
                                       F.count("Membership_Expiration").alias("n_with_expiration"))


def group_to_list(spark: SparkSession, root: str) -> DataFrame:
    """Item ids per order, sorted with repeats kept, as a replay manifest needs."""
    t = ShopTables(spark, root)
    return (t.woocommerce_order_items.groupBy("order_id")
            .agg(F.array_sort(F.collect_list("order_item_id")).alias("item_ids"))
            .select("order_id", "item_ids", F.size("item_ids").cast("bigint").alias("n_items")))


# -- refunds and reconciliation -------------------------------------------------------

def _refund_lines(t: ShopTables) -> DataFrame:
    return it.refund_lines(it.item_attributes(it.line_items(t.woocommerce_order_items),
                                              t.woocommerce_order_itemmeta))


def target_lookup(spark: SparkSession, root: str) -> DataFrame:
    """For each refund line, the refunded line's quantity and refund amount in the target."""
    t = ShopTables(spark, root)
    return it.target_lookup(_refund_lines(t), t.crm_order_items)


def lookup_fallback(spark: SparkSession, root: str) -> DataFrame:
    """For each refund line, its prior state from the target, else from the source line."""
    t = ShopTables(spark, root)
    prior = it.with_prior_state(_refund_lines(t), t.crm_order_items, t.woocommerce_order_items,
                                t.woocommerce_order_itemmeta)
    return prior.select("order_item_id", "refunded_item_id", "prior_source", "prior_qty", "prior_amount")


def refund_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Per refund line, the patch from that line alone against the prior state (not replay safe)."""
    t = ShopTables(spark, root)
    prior = it.with_prior_state(_refund_lines(t), t.crm_order_items, t.woocommerce_order_items,
                                t.woocommerce_order_itemmeta)
    return it.refund_adjust(prior)


def full_refund_state(spark: SparkSession, root: str) -> DataFrame:
    """Net quantity and refund amount of every refunded line, recomputed from the source."""
    t = ShopTables(spark, root)
    return it.refund_state(t.woocommerce_order_items, t.woocommerce_order_itemmeta)


def reconcile_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Items whose target record is missing, orphaned or disagrees with the source."""
    t = ShopTables(spark, root)
    return it.reconcile(t.woocommerce_order_items, t.woocommerce_order_itemmeta, t.crm_order_items)


# -- data quality ---------------------------------------------------------------------

def member_target_diff(spark: SparkSession, root: str) -> DataFrame:
    """Members the CRM's export lacks or should not have, and every field in which it differs from the source."""
    t = ShopTables(spark, root)
    fields = [c for c in MEMBER_SCHEMA.fieldNames() if c not in ("Member_ID", "Source")]
    return field_differences(_members_all(t, SyncSettings()), t.crm_members, "Member_ID", fields)


def order_target_diff(spark: SparkSession, root: str) -> DataFrame:
    """Orders the CRM's export lacks or should not have, and every field in which it differs from the source."""
    t = ShopTables(spark, root)
    fields = [c for c in ORDER_SCHEMA.fieldNames() if c != "Order_Number"]
    return field_differences(_orders_all(t), t.crm_orders, "Order_Number", fields)


def duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses of several customer rows, who are likely one person with several member records."""
    customers = ShopTables(spark, root).wc_customer_lookup.select(F.lower(F.trim("email")).alias("email"), "customer_id")
    return (customers.where(F.col("email") != "").groupBy("email")
            .agg(F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.size("customer_ids") > 1))


def quarantine_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders the sync drops (status) or cannot load (total); written to their own table."""
    t = ShopTables(spark, root)
    orders = order_posts(t.posts, synced_only=False).select("ID", "post_status")
    raw = order_attributes(orders, t.postmeta, {"_order_total": "raw"})
    synced = F.col("post_status").isin(list(config.SYNCED_ORDER_STATUSES))
    reason = (F.when(~synced, F.lit("status"))
              .when(F.col("raw").isNotNull() & clean_money("raw").isNull(), F.lit("total")))
    quarantined = raw.select("ID", "post_status", reason.alias("reason")).where(F.col("reason").isNotNull())
    path = out or f"{workspace(spark, 'quarantine_orders')}/quarantined_orders"
    quarantined.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def orphan_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Membership posts that can never reach a member record (no customer for the author)."""
    t = ShopTables(spark, root)
    users = t.wc_customer_lookup.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("post_author"))
    return (t.posts.where(F.col("post_type") == config.MEMBERSHIP_POST_TYPE)
            .join(users, "post_author", "left_anti").select("ID", "post_author", "post_status", "post_parent"))


def orphan_items(spark: SparkSession, root: str) -> DataFrame:
    """Order items whose order post does not exist."""
    t = ShopTables(spark, root)
    return (t.woocommerce_order_items.join(t.posts.select(F.col("ID").alias("order_id")), "order_id", "left_anti")
            .select("order_item_id", "order_id", "order_item_type"))


def validate_sources(spark: SparkSession, root: str) -> DataFrame:
    """Row count, NULL keys and repeated keys of every source table; fails on a schema mismatch."""
    return check_sources(ShopTables(spark, root))


# -- incremental sync -----------------------------------------------------------------

def _sync_table(spark: SparkSession, root: str, table: str, handler: str, name: str,
                settings: SyncSettings | None = None, routes: dict | None = None) -> DataFrame:
    """Run every handler of ``table``'s route (so the table can be acknowledged), and
    return the records ``handler`` sent to its target."""
    settings = settings or SyncSettings(routes=routes or dict(config.ROUTES))
    ctx = context(spark, root, name, settings)
    outputs: dict[str, DataFrame] = {}
    failed = run_cycle(ctx, tables=[table], outputs=outputs).where("status = 'failed'").select("handler", "error").collect()
    if failed:
        for records in outputs.values():
            records.unpersist()
        raise RuntimeError("; ".join(f"{row.handler}: {row.error}" for row in failed))
    for other, records in outputs.items():
        if other != handler:
            records.unpersist()
    if handler in outputs:
        result = cut(outputs[handler])
        outputs[handler].unpersist()
        return result
    schema, _ = TARGETS[HANDLERS[handler].target]
    return spark.createDataFrame([], schema)


def sync_members(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """Member records for customers with pending changes, upserted; the customer log acknowledged."""
    return _sync_table(spark, root, "wc_customer_lookup", "members", "sync_members", settings) \
        .select(*MEMBER_SCHEMA.fieldNames())


def sync_members_from_posts(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """Member records for members whose membership posts changed (all posts routes run)."""
    return _sync_table(spark, root, "posts", "members_from_posts", "sync_members_from_posts", settings) \
        .select(*MEMBER_SCHEMA.fieldNames())


def sync_orders(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """Order records for pending order posts, upserted; posts acknowledged once every posts route ran."""
    return _sync_table(spark, root, "posts", "orders", "sync_orders", settings).select(*ORDER_SCHEMA.fieldNames())


def sync_new_products(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """Product records with stock for products logged as inserted."""
    return _sync_table(spark, root, "posts", "new_products", "sync_new_products", settings)


def sync_updated_products(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """Product records for products logged only as updated; the target keeps its stock."""
    return _sync_table(spark, root, "posts", "updated_products", "sync_updated_products", settings) \
        .drop("Available_Stock")


def sync_order_items(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """Sale-line records for pending order items, upserted before the refund patches."""
    return _sync_table(spark, root, "woocommerce_order_items", "order_items", "sync_order_items", settings) \
        .select(*ORDER_ITEM_SCHEMA.fieldNames())


def sync_refunds(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """Refund patches (quantity, amount, status) of refunded lines touched by pending item changes."""
    return _sync_table(spark, root, "woocommerce_order_items", "refunds", "sync_refunds", settings) \
        .select("Order_Item_ID", "Item_Quantity", "Refund_Amount", "Order_Item_Status")


def sync_teachers(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """Teacher records for pending taxonomy changes of direct children of the teachers term."""
    return _sync_table(spark, root, "term_taxonomy", "teachers", "sync_teachers", settings)


def _upsert_items(ctx: SyncContext, records: DataFrame, ids: DataFrame) -> None:
    """Upsert item records and the refunds of the same lines, which the records do not know of."""
    t, target = ctx.tables, ctx.target("order_items")
    target.upsert(records, it.build_refund_patches(t.woocommerce_order_items, t.woocommerce_order_itemmeta, ids))


def sync_order_items_from_meta(spark: SparkSession, root: str) -> DataFrame:
    """Item records for pending item and item-attribute changes (routes item meta too)."""
    t = ShopTables(spark, root)
    pend = ch.pending(t.trigger_table, ["woocommerce_order_itemmeta", "woocommerce_order_items"])
    settings = SyncSettings(routes=dict(config.ROUTES_WITH_ITEM_META))
    ctx = context(spark, root, "sync_order_items_from_meta", settings)
    ids = pend.select("id").distinct()
    records = it.build_order_items(t.woocommerce_order_items, t.woocommerce_order_itemmeta, t.posts, settings, ids)
    records = cut(records)
    _upsert_items(ctx, records, ids)
    hwm = pend.agg(F.max("trigger_id")).first()[0]
    if hwm is not None:
        # Acknowledge only the attribute rows; item rows keep their own route (items, refunds).
        ctx.log.ack_through(["woocommerce_order_itemmeta"], hwm)
    return records


def resync_items_of_changed_orders(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """Re-sync every sale line of orders with pending post changes (new order status)."""
    t = ShopTables(spark, root)
    settings = settings or SyncSettings()
    orders = ch.changed_rows(order_posts(t.posts, synced_only=False).select("ID"), "ID",
                             ch.ids_for(ch.pending(t.trigger_table), "posts"))
    item_ids = (t.woocommerce_order_items.join(orders.select(F.col("ID").alias("order_id")), "order_id", "left_semi")
                .select(F.col("order_item_id").alias("id")))
    records = it.build_order_items(t.woocommerce_order_items, t.woocommerce_order_itemmeta, t.posts, settings,
                                   item_ids)
    records = cut(records)
    _upsert_items(context(spark, root, "resync_items_of_changed_orders", settings), records, item_ids)
    return records


def sync_cycle(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """One full pass; returns the per-handler report."""
    ctx = context(spark, root, "sync_cycle", settings)
    return run_cycle(ctx)


def sync_until_drained(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """Repeat sync cycles until no routed change is pending; returns the final log flags."""
    ctx = context(spark, root, "sync_until_drained", settings)
    return run_until_drained(ctx)


def backfill_member_since(spark: SparkSession, root: str, names: list[str] | None = None,
                          commit: bool = False, target: KeyedTarget | None = None) -> DataFrame:
    """(Member_ID, Member_Since) for all or named members; the log is not touched.

    A dry run (the default) returns the patch; ``commit`` partially upserts Member_Since
    into the member target and returns the patch as well.
    """
    from .plans.backfill import member_since_patch
    t = ShopTables(spark, root)
    patch = member_since_patch(spark, t.wc_customer_lookup, t.posts, t.postmeta, names)
    if commit:
        schema, key = TARGETS["members"]
        target = target or KeyedTarget(spark, f"{workspace(spark, 'backfill_member_since')}/members", schema, key)
        target.upsert(patch)
    return patch


# -- streams --------------------------------------------------------------------------

def stream_sync(spark: SparkSession, root: str, settings: SyncSettings | None = None) -> DataFrame:
    """Drain the log as a stream (all that is available, then stop); returns the log's
    (trigger_id, is_processed) afterwards. Handlers that fail to the end raise an error, after
    all others are done."""
    work = workspace(spark, "stream_sync")
    ctx = context(spark, root, "stream_sync", settings, work)
    if errors := run_stream_sync(ctx, ctx.tables.path("trigger_table"), f"{work}/checkpoint"):
        raise RuntimeError("; ".join(errors))
    return ctx.log.rows().select("trigger_id", "is_processed")


def stream_pending_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The compacted pending change per key, kept up to date while the log streams in."""
    work = workspace(spark, "stream_pending_by_key")
    return stream_state.stream_pending_by_key(spark, ShopTables(spark, root).path("trigger_table"),
                                              f"{work}/view", f"{work}/checkpoint")


def stream_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Logged changes per day and table as the log streams in, late rows included."""
    work = workspace(spark, "stream_daily_changes")
    return stream_state.stream_daily_changes(spark, ShopTables(spark, root).path("trigger_table"),
                                             f"{work}/view", f"{work}/checkpoint").select(
        "created_at", "table_name", "n_rows", "n_inserts", "distinct_ids")
