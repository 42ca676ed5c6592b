"""Sync properties: drained logs stay drained, streams equal batches, restarts lose nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidesync.config import ROUTES, SyncSettings
from tidesync.operators.changes import pending
from tidesync.plans.cycle import SyncContext, sync_cycle
from tidesync.sinks.changelog import ChangeLog
from tidesync.sources.shop import ShopTables
from tidesync.streaming.sync import stream_sync

SETTINGS = SyncSettings(tag="test", run_date=dt.date(2026, 12, 1))
TARGETS = ["members", "orders", "order_items", "products", "teachers"]


class Stop(RuntimeError):
    """Stops the stream between writing targets and acknowledging, for the test."""


def _ctx(spark, root, work, log_df=None):
    tables = ShopTables(spark, root)
    base = tables.trigger_table if log_df is None else log_df
    return SyncContext(spark, tables, ChangeLog(spark, base, f"{work}/log"), f"{work}/targets", SETTINGS)


def _state(ctx):
    out = {}
    for name in TARGETS:
        df = ctx.target(name).current()
        if name == "products":
            df = df.drop("Available_Stock")
        out[name] = sorted(tuple(r) for r in df.collect())
    return out


@pytest.fixture(scope="module")
def batch_run(spark, data_dir, tmp_path_factory):
    root = os.path.join(data_dir, "sf0.001")
    ctx = _ctx(spark, root, str(tmp_path_factory.mktemp("batch")))
    report = sync_cycle(ctx)
    return root, ctx, report


def test_cycle_acknowledges_routed_tables_only(batch_run):
    _, ctx, report = batch_run
    assert report.where(F.col("status") == "failed").count() == 0
    left = {r.table_name for r in pending(ctx.log.rows()).select("table_name").distinct().collect()}
    assert not (left & set(ROUTES))


def test_second_cycle_finds_nothing_routed(batch_run):
    _, ctx, _ = batch_run
    before = _state(ctx)
    report = sync_cycle(ctx)
    assert report.where(F.col("handler").isNotNull()).count() == 0
    assert _state(ctx) == before


def test_stream_equals_batch_and_survives_a_restart(spark, batch_run, tmp_path):
    root, batch_ctx, _ = batch_run
    files = str(tmp_path / "log_files")
    ShopTables(spark, root).trigger_table.repartitionByRange(3, "trigger_id").write.parquet(files)
    ctx = _ctx(spark, root, str(tmp_path / "stream"), spark.read.parquet(files))

    def stop(batch_id):
        if batch_id == 1:
            raise Stop("stop")

    with pytest.raises(Exception):
        stream_sync(ctx, files, str(tmp_path / "ck"), max_files_per_trigger=1, after_targets=stop)
    stream_sync(ctx, files, str(tmp_path / "ck"), max_files_per_trigger=1)
    assert _state(ctx) == _state(batch_ctx)
    streamed = sorted(tuple(r) for r in ctx.log.rows().select("trigger_id", "is_processed").collect())
    batched = sorted(tuple(r) for r in batch_ctx.log.rows().select("trigger_id", "is_processed").collect())
    assert streamed == batched


def test_stream_views_of_an_empty_log(spark, tmp_path):
    from tidesync.schemas import LOG_SCHEMA
    from tidesync.streaming.state import stream_daily_changes, stream_pending_by_key

    folder = str(tmp_path / "empty_log")
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(folder)
    assert stream_pending_by_key(spark, folder, str(tmp_path / "v1"), str(tmp_path / "c1")).count() == 0
    assert stream_daily_changes(spark, folder, str(tmp_path / "v2"), str(tmp_path / "c2")).count() == 0


def test_refused_records_are_kept_and_their_changes_stay_pending(spark, data_dir, tmp_path):
    import pandas as pd

    from tidesync.plans.cycle import DrainStopped, refused_records, sync_until_drained

    # A made-up receiving service for the test: it rejects members whose id is divisible by 7.
    def receiver(chunk: pd.DataFrame) -> pd.DataFrame:
        key = chunk.columns[0]
        bad = chunk[key] % 7 == 0 if key == "Member_ID" else pd.Series(False, index=chunk.index)
        return pd.DataFrame({key: chunk[key], "status": bad.map({True: "rejected", False: "accepted"}),
                             "error": bad.map({True: "rejected for the test", False: None})})

    ctx = _ctx(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "work"))
    ctx.receiver = receiver
    with pytest.raises(DrainStopped, match="wc_customer_lookup"):
        sync_until_drained(ctx)
    members = {r.Member_ID for r in ctx.target("members").current().collect()}
    assert members and all(m % 7 for m in members)
    left = pending(ctx.log.rows()).where(F.col("table_name").isin(list(ROUTES))).collect()
    refused = {r.record_id for r in refused_records(ctx.log).where("object = 'member'").collect()}
    assert refused and all(m % 7 == 0 for m in refused)
    # Left are the changes of refused members and those of their memberships, as first logged.
    posts, customers = ctx.tables.posts, ctx.tables.wc_customer_lookup
    users = {r.user_id for r in customers.where("customer_id % 7 = 0 and user_id is not null").collect()}
    theirs = {r.ID for r in posts.where("post_type = 'wc_user_membership'").collect() if r.post_author in users}
    assert left and all(r.id in (refused if r.table_name == "wc_customer_lookup" else theirs) for r in left)
    assert {r.table_name for r in left} <= {"wc_customer_lookup", "posts"}
    assert ctx.log.appended().count() == 0


def test_a_failing_handler_keeps_its_table_pending(spark, data_dir, tmp_path, monkeypatch):
    from tidesync.plans import cycle

    def broken(ctx, keys):
        raise RuntimeError("order build failed for the test")

    monkeypatch.setitem(cycle.HANDLERS, "orders", cycle.Handler("orders", broken))
    ctx = _ctx(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "work"))
    report = {(r.handler, r.status) for r in sync_cycle(ctx).collect()}
    assert ("orders", "failed") in report and ("members", "ok") in report
    left = {r.table_name for r in pending(ctx.log.rows()).select("table_name").distinct().collect()}
    assert "posts" in left and "wc_customer_lookup" not in left and "woocommerce_order_items" not in left


def test_a_job_raises_its_handlers_error(spark, data_dir, monkeypatch):
    from tidesync import jobs
    from tidesync.plans import cycle

    def broken(ctx, keys):
        raise RuntimeError("order build failed for the test")

    monkeypatch.setitem(cycle.HANDLERS, "orders", cycle.Handler("orders", broken))
    with pytest.raises(RuntimeError, match="order build failed for the test"):
        jobs.sync_orders(spark, os.path.join(data_dir, "sf0.001"))


def test_streams_read_a_log_of_many_files(spark, data_dir, tmp_path):
    from tidesync import jobs

    source = os.path.join(data_dir, "sf0.001", "trigger_table.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(str(tmp_path / "trigger_table.parquet"))
    one = jobs.stream_daily_changes(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert one and sorted(one) == sorted(jobs.stream_daily_changes(spark, str(tmp_path)).collect())


def test_changes_logged_after_an_enqueue_are_pending(spark, tmp_path):
    from tidesync.schemas import LOG_SCHEMA

    day = dt.date(2026, 12, 1)
    logged = [(1, 10, day, "INSERT", "posts", False)]
    log = ChangeLog(spark, spark.createDataFrame(logged, LOG_SCHEMA), str(tmp_path))
    log.enqueue(spark.createDataFrame([(10,)], "id long"), "posts", "UPDATE", day)
    top = log.raw().agg(F.max("trigger_id")).first()[0]
    log.ack_through(["posts"], 1, top)
    assert pending(log.rows()).count() == 0
    # The database counts on from its own last number, below and at those of the enqueued row.
    later = logged + [(n, 10 + n, day, "UPDATE", "posts", False) for n in (2, top)]
    log = ChangeLog(spark, spark.createDataFrame(later, LOG_SCHEMA), str(tmp_path))
    assert sorted(r.trigger_id for r in pending(log.rows()).collect()) == sorted([2, top])


def test_a_later_stream_run_delivers_what_failed(spark, data_dir, batch_run, tmp_path):
    from tidesync.plans.cycle import HANDLERS, Handler

    def broken(ctx, keys):
        raise RuntimeError("order build failed for the test")

    root, work = os.path.join(data_dir, "sf0.001"), str(tmp_path / "work")
    pending_tables = []
    for handlers in (HANDLERS | {"orders": Handler("orders", broken)}, HANDLERS):
        ctx = _ctx(spark, root, work)
        ctx.handlers = handlers
        stream_sync(ctx, ctx.tables.path("trigger_table"), str(tmp_path / "ck"))
        left = pending(ctx.log.rows(), list(ROUTES)).select("table_name").distinct().collect()
        pending_tables.append([r.table_name for r in left])
    assert pending_tables == [["posts"], []]
    assert _state(ctx) == _state(batch_run[1])


@pytest.mark.parametrize("job", ["full_sync_order_items", "resync_items_of_changed_orders", "sync_order_items_from_meta"])
def test_item_targets_hold_refunds(spark, data_dir, tmp_path, monkeypatch, job):
    from tidesync import jobs

    root = os.path.join(data_dir, "sf0.001")
    monkeypatch.setattr(jobs, "workspace", lambda *_: str(tmp_path))
    returned = {r.Order_Item_ID for r in getattr(jobs, job)(spark, root).collect()}
    folder = tmp_path if job.startswith("full") else tmp_path / "targets"
    items = {r.Order_Item_ID: r for r in jobs._target(spark, str(folder), "order_items").current().collect()}
    refunded = [r for r in jobs.full_refund_state(spark, root).collect() if r.Order_Item_ID in returned]
    assert refunded
    for r in refunded:
        held = items[r.Order_Item_ID]
        assert (held.Item_Quantity, held.Refund_Amount, held.Order_Item_Status) == (
            r.Item_Quantity, r.Refund_Amount, "Refunded")


def test_archiving_twice_moves_rows_once(spark, data_dir, tmp_path):
    from tidesync import jobs

    root = os.path.join(data_dir, "sf0.001")
    whole = ShopTables(spark, root).trigger_table.count()
    first = jobs.archive_log(spark, root, folder=str(tmp_path)).count()
    archived = spark.read.parquet(str(tmp_path / "archive")).count()
    assert 0 < archived == whole - first
    assert jobs.archive_log(spark, root, folder=str(tmp_path)).count() == first
    assert spark.read.parquet(str(tmp_path / "archive")).count() == archived


def test_archiving_takes_in_later_rows_and_acknowledgements(spark, tmp_path):
    from tidesync import jobs
    from tidesync.schemas import LOG_SCHEMA

    old, new = dt.date(2025, 5, 1), dt.date(2026, 5, 1)
    logged = [(1, 10, old, "INSERT", "posts", True), (2, 11, old, "INSERT", "posts", False), (3, 12, new, "UPDATE", "posts", True)]
    roots = [str(tmp_path / name) for name in ("first", "later")]
    for root, rows in zip(roots, (logged, logged + [(4, 13, new, "UPDATE", "posts", False)])):
        spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{root}/trigger_table.parquet")
    state, folder = str(tmp_path / "log"), str(tmp_path / "archive")

    def remaining(root):
        return {r.trigger_id: r.is_processed for r in jobs.archive_log(spark, root, folder=folder, log_dir=state).collect()}
    assert remaining(roots[0]) == {2: False, 3: True}
    ChangeLog(spark, spark.createDataFrame(logged, LOG_SCHEMA), state).ack_through(["posts"], 3)
    assert remaining(roots[1]) == remaining(roots[1]) == {3: True, 4: False}
    assert sorted(r.trigger_id for r in spark.read.parquet(f"{folder}/archive").collect()) == [1, 2]


def test_a_stream_reports_handlers_that_fail_to_the_end(spark, data_dir, monkeypatch):
    from tidesync import jobs
    from tidesync.plans import cycle

    def broken(ctx, keys):
        raise RuntimeError("order build failed for the test")

    monkeypatch.setitem(cycle.HANDLERS, "orders", cycle.Handler("orders", broken))
    with pytest.raises(RuntimeError, match="orders: .*order build failed for the test"):
        jobs.stream_sync(spark, os.path.join(data_dir, "sf0.001"))


def test_names_are_found_whatever_their_case_and_accents(spark, tmp_path):
    """The people are made up for this test."""
    from tidesync import upkeep
    from tidesync.schemas import LOG_SCHEMA, SOURCE_SCHEMAS

    people = [(1, "Zoé", "Ångström"), (2, "zoe", " Angstrom "), (3, "Ann", "Lee Roy"), (4, "José", "Nuñez")]
    schema = SOURCE_SCHEMAS["wc_customer_lookup"]
    rows = [tuple({"customer_id": i, "first_name": f, "last_name": n}.get(c) for c in schema.fieldNames()) for i, f, n in people]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "wc_customer_lookup.parquet"))
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(str(tmp_path / "trigger_table.parquet"))
    typed = ["ZOE ANGSTROM", " ann \t lee roy", "Ann  Leeroy", "Jose\u0301 NUNEZ", "JOSE NUNEZ", "Ann", "", None]
    names = spark.createDataFrame([(t,) for t in typed + typed], "typed_name string")
    got = {r.typed_name: (r.status, r.customer_ids) for r in upkeep.requeue_named_members(
        spark, str(tmp_path), names, log_dir=str(tmp_path / "log")).collect()}
    assert got == dict(zip(typed, [("ambiguous", [1, 2]), ("found", [3]), ("unknown", []), ("found", [4]), ("found", [4]),
                                   ("invalid", []), ("invalid", []), ("invalid", [])]))
    log = ChangeLog(spark, ShopTables(spark, str(tmp_path)).trigger_table, str(tmp_path / "log"))
    assert sorted((r.id, r.operation) for r in log.rows().collect()) == [(3, "UPDATE"), (4, "UPDATE")]


def test_acknowledged_rows_are_stored_as_ranges(spark, tmp_path):
    """What is stored grows with the gaps between acknowledged rows, whatever their number and order."""
    names = ["posts", "postmeta", "usermeta"]
    rows = (spark.range(1, 25_001).selectExpr("id AS trigger_id", "id AS id", "element_at(array('posts', 'postmeta', 'usermeta'), "
                                              "cast(id % 3 AS int) + 1) AS table_name")
            .selectExpr("trigger_id", "'UPDATE' AS operation", "id", "table_name", "false AS is_processed",
                        "timestamp'2026-01-01' AS created_at"))
    late, refused = 9_000, 12_000
    log = ChangeLog(spark, rows, str(tmp_path))
    seen = log.tracked().where(~F.col("trigger_id").isin(late, refused))
    second, first = seen.where("trigger_id > 7000"), seen.where("trigger_id <= 7000")
    for part in (second, first, second):  # the last one is a replay
        log.ack_rows(part, names[:2])
    stored = ChangeLog(spark, rows, str(tmp_path))
    left = {(r.table_name, r.trigger_id) for r in pending(stored.rows()).select("table_name", "trigger_id").collect()}
    assert left == {(names[i % 3], i) for i in range(1, 25_001) if i % 3 == 2 or i in (late, refused)}
    # Three blocks of ids and two gaps for each of two tables.
    assert stored.acked.current().selectExpr("sum(size(ranges))").first()[0] == 2 * (3 + 2)
    assert stored.resolve(rows, enqueued=True).where("is_processed").count() == 0


def test_ids_become_few_ranges_before_they_are_sorted(spark):
    from tidesync.sinks.changelog import id_ranges, joined_ranges

    ids = [*range(5, 1000), 1001, 1001, 1003, *range(1100, 1130), *range(-70, -3)]  # one id twice, some missing
    parts = id_ranges(spark.createDataFrame([(i, 0) for i in ids], "trigger_id long, k long"), "k")
    got = parts.collect()
    assert len(got) < len(ids) / 10 and sorted(i for r in got for i in range(r.first, r.last + 1)) == sorted(set(ids))
    assert sorted((r.first, r.last) for r in joined_ranges(parts, "k").collect()) == [
        (-70, -4), (5, 999), (1001, 1001), (1003, 1003), (1100, 1129)]
