"""One sync cycle: pending changes -> compacted keys -> entity handlers -> targets -> acks.

A cycle reads the pending log once, compacts the rows to one per key and checkpoints that
(much smaller) key set, which also holds the greatest sequence read and which every
handler then reuses. Each routed table is acknowledged up to that sequence only after all
of its handlers succeeded; a failing handler leaves its table pending and does not stop
the others. Rows that arrive during the run have a greater sequence and stay pending, as
do the rows that led to a record the receiving service refused.
"""

from __future__ import annotations

import threading
import traceback
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import MEMBERSHIP_POST_TYPE, ORDERED_ROUTES, SyncSettings
from ..functions.columns import map_codes
from ..operators.changes import compact, pending
from ..operators.iterate import cut
from ..schemas import OBJECT_NAMES, TARGETS
from ..sinks.changelog import ChangeLog
from ..sinks.delivery import DELIVERY_TASKS, Sender, deliver
from ..sinks.targets import KeyedTarget
from ..sources.shop import ShopTables
from .items import build_order_items, build_refund_patches, refund_links
from .members import build_members
from .orders import build_orders
from .products import build_products, build_teachers


@dataclass
class SyncContext:
    """Where a sync reads from and writes to.

    ``targets_dir`` holds one keyed snapshot target per entity. With a ``receiver``
    (a chunk sender, see ``sinks.delivery.deliver``) records are first delivered and only
    accepted ones reach the target; refused ones are kept with their reason in the log's
    reject table, and the log rows that led to them stay pending for a later cycle.
    """

    spark: SparkSession
    tables: ShopTables
    log: ChangeLog
    targets_dir: str
    settings: SyncSettings = field(default_factory=SyncSettings)
    receiver: Sender | None = None
    delivery_parallelism: int = DELIVERY_TASKS
    handlers: dict[str, Handler] = field(default_factory=lambda: HANDLERS, repr=False)
    _targets: dict[str, KeyedTarget] = field(default_factory=dict, repr=False)
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    def target(self, name: str) -> KeyedTarget:
        with self._lock:
            if name not in self._targets:
                schema, key = TARGETS[name]
                self._targets[name] = KeyedTarget(self.spark, f"{self.targets_dir.rstrip('/')}/{name}", schema, key)
            return self._targets[name]


def rekey_membership_posts(post_ids: DataFrame, posts: DataFrame, customers: DataFrame) -> DataFrame:
    """Changed post ids -> distinct customer ids of the members whose memberships changed."""
    authors = (posts.where(F.col("post_type") == MEMBERSHIP_POST_TYPE)
               .join(post_ids.select(F.col("id").alias("ID")), "ID", "left_semi")
               .select(F.col("post_author").alias("user_id")).distinct())
    return (customers.join(authors, "user_id", "left_semi")
            .select(F.col("customer_id").alias("id")).distinct())


def _ids(keys: DataFrame) -> DataFrame:
    return keys.select("id").distinct()


# A handler builds records from the compacted pending changes of its source table.
Builder = Callable[[SyncContext, DataFrame], DataFrame]


def _members(ctx: SyncContext, keys: DataFrame) -> DataFrame:
    t = ctx.tables
    return build_members(t.wc_customer_lookup, t.usermeta, t.posts, t.postmeta, ctx.settings, _ids(keys))


def _members_from_posts(ctx: SyncContext, keys: DataFrame) -> DataFrame:
    t = ctx.tables
    ids = cut(rekey_membership_posts(_ids(keys), t.posts, t.wc_customer_lookup))
    return build_members(t.wc_customer_lookup, t.usermeta, t.posts, t.postmeta, ctx.settings, ids)


def _orders(ctx: SyncContext, keys: DataFrame) -> DataFrame:
    t = ctx.tables
    return build_orders(t.posts, t.postmeta, t.wc_customer_lookup, _ids(keys))


def _new_products(ctx: SyncContext, keys: DataFrame) -> DataFrame:
    t = ctx.tables
    ids = _ids(keys.where(F.col("operation") == "INSERT"))
    return build_products(t.posts, t.wc_product_meta_lookup, t.term_relationships, t.term_taxonomy,
                          t.terms, ctx.settings, ids, with_stock=True)


def _updated_products(ctx: SyncContext, keys: DataFrame) -> DataFrame:
    t = ctx.tables
    ids = _ids(keys.where(F.col("operation") == "UPDATE"))
    return build_products(t.posts, t.wc_product_meta_lookup, t.term_relationships, t.term_taxonomy,
                          t.terms, ctx.settings, ids, with_stock=False)


def _order_items(ctx: SyncContext, keys: DataFrame) -> DataFrame:
    t = ctx.tables
    return build_order_items(t.woocommerce_order_items, t.woocommerce_order_itemmeta, t.posts,
                             ctx.settings, _ids(keys))


def _refunds(ctx: SyncContext, keys: DataFrame) -> DataFrame:
    t = ctx.tables
    return build_refund_patches(t.woocommerce_order_items, t.woocommerce_order_itemmeta, _ids(keys))


def _teachers(ctx: SyncContext, keys: DataFrame) -> DataFrame:
    t = ctx.tables
    return build_teachers(t.term_taxonomy, t.terms, ctx.settings, _ids(keys))


def _own_keys(ctx: SyncContext, refused: DataFrame) -> DataFrame:
    return refused


def _membership_posts(ctx: SyncContext, refused: DataFrame) -> DataFrame:
    """Member ids -> the membership posts of those members."""
    t = ctx.tables
    users = (t.wc_customer_lookup.join(refused.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
             .where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("post_author")))
    return (t.posts.where(F.col("post_type") == MEMBERSHIP_POST_TYPE).join(users, "post_author", "left_semi")
            .select(F.col("ID").alias("id")))


def _refunded_and_refunds(ctx: SyncContext, refused: DataFrame) -> DataFrame:
    """Refunded lines -> themselves and the refund lines that point to them."""
    links = refund_links(ctx.tables.woocommerce_order_items, ctx.tables.woocommerce_order_itemmeta)
    return refused.unionByName(
        links.join(refused.select(F.col("id").alias("refunded_item_id")), "refunded_item_id", "left_semi")
        .select(F.col("order_item_id").alias("id")))


@dataclass(frozen=True)
class Handler:
    """An entity handler: its target, its record builder, and which changed keys lead to given records."""

    target: str
    build: Builder
    causes: Builder = _own_keys


HANDLERS: dict[str, Handler] = {
    "members": Handler("members", _members),
    "members_from_posts": Handler("members", _members_from_posts, _membership_posts),
    "orders": Handler("orders", _orders),
    "new_products": Handler("products", _new_products),
    "updated_products": Handler("products", _updated_products),
    "order_items": Handler("order_items", _order_items),
    "order_items_from_meta": Handler("order_items", _order_items),
    "refunds": Handler("order_items", _refunds, _refunded_and_refunds),
    "teachers": Handler("teachers", _teachers),
}

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("handler", T.StringType()),
    T.StructField("target", T.StringType()), T.StructField("records", T.LongType()),
    T.StructField("rejected", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


def handled(ctx: SyncContext, name: str, keys: DataFrame) -> tuple[DataFrame, int, int, DataFrame | None]:
    """Build one handler's records and deliver them (if a receiver is set).

    Returns (records for the target, their count, refused count, changed keys that led to
    refused records as (table_name, id), None if there are none). The records are persisted,
    so the count and the target do not build them twice (a lost executor recomputes its part
    from lineage).
    """
    h = ctx.handlers[name]
    key = ctx.target(h.target).key
    records = h.build(ctx, keys).persist(StorageLevel.MEMORY_AND_DISK)
    rejected, held = 0, None
    if ctx.receiver is not None:
        results = cut(deliver(records, ctx.receiver, key, ctx.settings.chunk_size, ctx.delivery_parallelism))
        refused = results.where(F.col("status") != "accepted").select(F.col(key).alias("id"), "error")
        rejected = refused.count()
        if rejected:
            ctx.log.add_rejects(refused, h.target, ctx.settings.run_date)
            held = cut(keys.select("table_name", "id").join(h.causes(ctx, refused.select("id")), "id", "left_semi"))
        built = records
        records = built.join(results.where(F.col("status") == "accepted").select(key), key, "left_semi") \
            .persist(StorageLevel.MEMORY_AND_DISK)
        records.count()
        built.unpersist()
    return records, records.count(), rejected, held


def run_routes(ctx: SyncContext, keys: DataFrame, routes: dict[str, list[str]],
               outputs: dict[str, DataFrame] | None = None) -> tuple[list[tuple], list[str], list[DataFrame]]:
    """Run the handlers of every routed table; returns (report rows, fully synced tables,
    sets of (table_name, id) whose records were refused).

    Handlers are independent, but with a receiver those of ``ORDERED_ROUTES`` deliver items before
    refunds. The others run concurrently from a thread pool: the many small jobs of an
    incremental run overlap instead of queueing. Then each target is published once, with the
    records of all its handlers in the order of the routes. A failing handler or target does
    not stop the others, but its tables are not reported as synced.
    """
    changed = {row[0] for row in keys.select("table_name").distinct().collect()}
    held: list[DataFrame] = []
    steps = [(table, name) for table, handlers in routes.items() if table in changed for name in handlers]
    built: dict[tuple[str, str], tuple[DataFrame, int, int]] = {}
    errors: dict[tuple[str, str], str] = {}

    def failed(steps: list[tuple[str, str]], exc: Exception) -> None:
        errors.update(dict.fromkeys(steps, "".join(traceback.format_exception_only(exc)).strip()))

    def chain(steps: list[tuple[str, str]]) -> None:
        for table, name in steps:
            try:
                *result, refused = handled(ctx, name, keys.where(F.col("table_name") == table))
                built[table, name] = tuple(result)
                if refused is not None:
                    held.append(refused)
            except Exception as exc:
                failed([(table, name)], exc)

    def publish(target: str) -> None:
        own = [step for step in steps if step in built and ctx.handlers[step[1]].target == target and built[step][1]]
        if own:
            try:
                ctx.target(target).upsert(*(built[step][0] for step in own))
            except Exception as exc:
                failed(own, exc)

    ordered = [step for step in steps if ctx.receiver is not None and step[0] in ORDERED_ROUTES]
    chains = [[step] for step in steps if step not in ordered] + [ordered]
    with ThreadPoolExecutor(max_workers=len(chains)) as pool:
        list(pool.map(chain, chains))
        list(pool.map(publish, dict.fromkeys(ctx.handlers[name].target for _, name in steps)))
    report = []
    for table, name in steps:
        records, n, rejected = built.get((table, name), (None, None, None))
        error = errors.get((table, name))
        if outputs is not None and not error:
            outputs[name] = records
        elif records is not None:
            records.unpersist()
        report.append((table, name, ctx.handlers[name].target, None if error else n, None if error else rejected,
                       "failed" if error else "ok", error))
    unsynced = {table for table, _ in errors}
    return report, [t for t in routes if t in changed and t not in unsynced], held


def without_held(rows: DataFrame, held: list[DataFrame]) -> DataFrame:
    """Log rows but those whose key led to a refused record."""
    for keys in held:
        rows = rows.join(keys, ["table_name", "id"], "left_anti")
    return rows


def sync_cycle(ctx: SyncContext, tables: list[str] | None = None,
               outputs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run one pass over the routed tables (all, or ``tables``); one report row per handler.

    Unrouted tables with pending rows are reported with handler NULL and stay pending.
    ``outputs``, when given, receives each handler's records as sent to its target.
    """
    routes = {t: h for t, h in ctx.settings.routes.items() if tables is None or t in tables}
    pend = pending(ctx.log.tracked())
    keys = cut(compact(pend, *(F.max(F.when(F.col("enqueued") == own, F.col("trigger_id"))).alias(name)
                               for name, own in (("last_logged", False), ("last_enqueued", True)))))
    marks = keys.agg(F.max("last_logged"), F.max("last_enqueued")).first()
    report, done, held = run_routes(ctx, keys, routes, outputs)
    partly = {row[0] for row in report if row[4]}
    ctx.log.ack_through([t for t in done if t not in partly], *marks)
    if partly & set(done):
        ctx.log.ack_rows(without_held(pend, held), sorted(partly & set(done)))
    others = (keys.where(~F.col("table_name").isin(list(ctx.settings.routes)))
              .groupBy("table_name").agg(F.sum("n_changes").alias("records")).collect())
    for row in others:
        report.append((row["table_name"], None, None, int(row["records"]), None, "unrouted", None))
    return ctx.spark.createDataFrame(report, REPORT_SCHEMA)


def routed_pending(ctx: SyncContext) -> int:
    """How many log rows of routed tables are pending."""
    return pending(ctx.log.rows(), list(ctx.settings.routes)).count()


def refused_records(log: ChangeLog) -> DataFrame:
    """(object, record_id, error): every record a receiving service refused, once."""
    return (log.rejects().groupBy(map_codes(F.col("target"), OBJECT_NAMES).alias("object"), "record_id")
            .agg(F.max("error").alias("error")))


class DrainStopped(RuntimeError):
    """A cycle handled nothing although routed changes are pending."""


def sync_until_drained(ctx: SyncContext) -> DataFrame:
    """Repeat cycles until no routed change is pending.

    Returns the log's (trigger_id, is_processed) after the last cycle. When a cycle leaves as
    much pending as it found, the next would end the same way: what is left is raised as an error.
    """
    left = routed_pending(ctx)
    while left:
        report = sync_cycle(ctx)
        before, left = left, routed_pending(ctx)
        if left >= before:
            tables = pending(ctx.log.rows(), list(ctx.settings.routes)).groupBy("table_name").count().collect()
            errors = {row["error"] for row in report.where("error is not null").select("error").collect()}
            raise DrainStopped("still pending: " + ", ".join(f"{r['table_name']} {r['count']}" for r in tables)
                               + "".join(f"; {e}" for e in sorted(errors)))
    return ctx.log.rows().select("trigger_id", "is_processed")
