"""Small hand-built cases, one or more per semantic rule of the sync."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidesync.config import SyncSettings
from tidesync.functions.columns import (clean_money, csv_line, first_present, iso_datetime, map_codes,
                                        override_unless_sentinel, split_full_name, time_text)
from tidesync.functions.records import dates_to_text, json_records
from tidesync.operators import changes as ch
from tidesync.operators import taxonomy
from tidesync.plans import items as it
from tidesync.plans.members import build_members, state_name
from tidesync.plans.orders import build_orders
from tidesync.plans.products import build_products
from tidesync.schemas import PRODUCT_SCHEMA, SOURCE_SCHEMAS
from tidesync.sinks.changelog import ChangeLog
from tidesync.sinks.delivery import chunk_batches, deliver
from tidesync.sinks.targets import KeyedTarget

SETTINGS = SyncSettings(tag="test", run_date=dt.date(2026, 12, 1))
T0 = dt.datetime(2024, 5, 1, 14, 30, 5)


def table(spark, name, rows):
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def log_row(tid, id_, op="UPDATE", table_name="posts", processed=False, day=dt.date(2026, 12, 1)):
    return {"trigger_id": tid, "id": id_, "created_at": day, "operation": op, "table_name": table_name,
            "is_processed": processed}


def post(id_, type_="product", parent=0, status="publish", author=1, date=T0, title="t"):
    return {"ID": id_, "post_author": author, "post_date": date, "post_title": title, "post_excerpt": "",
            "post_status": status, "post_type": type_, "post_parent": parent, "guid": f"g{id_}"}


def workdir(tmp_path, name):
    return str(tmp_path / name)


# -- change log ----------------------------------------------------------------------

def test_compact_keeps_latest_sequence_and_any_insert(spark):
    log = table(spark, "trigger_table", [log_row(1, 7, "INSERT"), log_row(2, 7, "UPDATE"),
                                         log_row(3, 8, "UPDATE", processed=True)])
    rows = ch.compact(ch.pending(log)).collect()
    assert [(r.id, r.trigger_id, r.operation, r.n_changes) for r in rows] == [(7, 2, "INSERT", 2)]


def test_ack_only_up_to_what_was_read(spark, tmp_path):
    base = table(spark, "trigger_table", [log_row(1, 7), log_row(2, 8)])
    log = ChangeLog(spark, base, workdir(tmp_path, "log"))
    log.ack_through(["posts"], 2)
    log.enqueue(spark.createDataFrame([(9,)], "id long"), "posts", "UPDATE", dt.date(2026, 12, 2))
    state = {r.id: r.is_processed for r in log.rows().collect()}
    assert state == {7: True, 8: True, 9: False}
    # Acknowledging twice changes nothing.
    log.ack_through(["posts"], 2)
    assert {r.id: r.is_processed for r in log.rows().collect()} == state


def test_enqueued_ids_are_distinct_and_above_the_maximum(spark, tmp_path):
    base = table(spark, "trigger_table", [log_row(100, 1)])
    log = ChangeLog(spark, base, workdir(tmp_path, "log"))
    ids = spark.range(0, 50, numPartitions=4).select(F.col("id"))
    new = log.enqueue(ids, "wc_customer_lookup", "UPDATE", dt.date(2026, 12, 2)).collect()
    tids = [r.trigger_id for r in new]
    assert len(set(tids)) == 50 and min(tids) > 100


def test_route_reports_unrouted_tables(spark):
    log = table(spark, "trigger_table", [log_row(1, 5, table_name="woocommerce_order_itemmeta"),
                                         log_row(2, 6, table_name="term_taxonomy")])
    routed = {(r.table_name, r.handler) for r in ch.route(ch.compact(ch.pending(log))).collect()}
    assert routed == {("woocommerce_order_itemmeta", None), ("term_taxonomy", "teachers")}
    assert [r.table_name for r in ch.unrouted(log).collect()] == ["woocommerce_order_itemmeta"]


def test_capture_is_null_safe_and_exact(spark):
    schema = "customer_id long, email string, username string"
    old = spark.createDataFrame([(1, None, "a"), (2, "x@y", "b"), (3, "A@y", "c")], schema)
    new = spark.createDataFrame([(1, "v@w", "a"), (2, "x@y", "bb"), (3, "a@y", "c"), (4, "n", "d")], schema)
    watched = {r.id for r in ch.capture_updates(new, old, "customer_id", ["customer_id", "email"]).collect()}
    assert watched == {1, 3}
    assert {r.id for r in ch.capture_inserts(new, old, "customer_id").collect()} == {4}
    loose = {r.id for r in ch.capture_updates(new, old, "customer_id", ["email"], null_safe=False).collect()}
    assert loose == {3}


# -- scalar functions ----------------------------------------------------------------

@pytest.mark.parametrize("raw,want", [
    ("2.665", Decimal("2.66")), ("1.015", Decimal("1.02")), ("abc", None), ("1e20", Decimal("99999999999999.99")),
    (None, None), ("", None), ("1,250.00", None), ("-1e30", Decimal("-99999999999999.99")), ("12.345", Decimal("12.34")),
])
def test_clean_money(spark, raw, want):
    row = spark.createDataFrame([(raw,)], "raw string").select(clean_money("raw").alias("v")).first()
    assert row.v == want


def test_state_names_accept_only_exact_codes(spark):
    df = spark.createDataFrame([("IL",), ("UT",), ("Ontario",), ("il",), (" NY",), ("DC",)], "state string")
    assert [r.s for r in df.select(state_name(F.col("state")).alias("s")).collect()] == [
        "Illinois", "Utah", None, None, None, "District of Columbia"]


def test_first_present_counts_empty_as_present(spark):
    df = spark.createDataFrame([("", "B"), (None, "B"), (None, None)], "b string, s string")
    assert [r.v for r in df.select(first_present("b", "s").alias("v")).collect()] == ["", "B", None]


def test_variation_overrides_product_unless_sentinel(spark):
    df = spark.createDataFrame([("5", "9"), ("5", "0"), ("5", None)], "p string, v string")
    assert [r.x for r in df.select(override_unless_sentinel("p", "v").alias("x")).collect()] == ["9", "5", "5"]


def test_split_full_name(spark):
    df = spark.createDataFrame([("  Ada  Lovelace King ",), ("Plato",), ("\tA\nB",)], "full string")
    out = [tuple(r.n) for r in df.select(split_full_name("full").alias("n")).collect()]
    assert out == [("Ada", "Lovelace King", True), (None, None, False), ("A", "B", True)]


def test_datetimes_render_without_zone_shift(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(T0,)], "d timestamp_ntz")
        row = df.select(iso_datetime("d").alias("iso"), time_text("d").alias("t")).first()
        assert (row.iso, row.t) == ("2024-05-01T14:30:05Z", "14:30:05")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_dates_to_text_walks_nested_values(spark):
    df = spark.createDataFrame([(1, T0, ("2020-01-01", T0), [T0, None])],
                               "id long, d timestamp_ntz, s struct<txt:string,at:timestamp_ntz>, l array<timestamp_ntz>")
    row = dates_to_text(df).first()
    assert row.d == "2024-05-01" and tuple(row.s) == ("2020-01-01", "2024-05-01") and row.l == ["2024-05-01", None]


def test_csv_line_quotes_only_when_needed(spark):
    df = spark.createDataFrame([(1, 'say "hi"', "a,b", None, "line\nbreak", " pad ")],
                               "id long, q string, c string, n string, l string, p string")
    line = df.select(csv_line(df.columns).alias("x")).first().x
    assert line == '1,"say ""hi""","a,b",,"line\nbreak", pad '


def test_json_records_keep_nulls_and_decimal_text(spark):
    df = spark.createDataFrame([(7, None, Decimal("45.00"))], "Order_Number long, Note string, Total decimal(16,2)")
    assert json_records(df, "Order_Number").first().json == '{"Order_Number":7,"Note":null,"Total":"45.00"}'


# -- entities ------------------------------------------------------------------------

def test_member_plan_active_post_and_first_start(spark):
    customers = table(spark, "wc_customer_lookup", [
        {"customer_id": 1, "user_id": 101, "state": "IL"}, {"customer_id": 2, "user_id": 102, "state": "XX"},
        {"customer_id": 3, "user_id": 103}, {"customer_id": 4, "user_id": None}])
    posts = table(spark, "posts", [
        post(10, "wc_user_membership", 411, "wcm-active", 101), post(11, "wc_user_membership", 7472, "wcm-active", 101),
        post(12, "wc_user_membership", 411, "wcm-expired", 101), post(13, "wc_user_membership", 999, "wcm-active", 103)])
    postmeta = table(spark, "postmeta", [
        {"meta_id": 1, "post_id": 12, "meta_key": "_start_date", "meta_value": "2019-03-01 00:00:00"},
        {"meta_id": 2, "post_id": 11, "meta_key": "_start_date", "meta_value": "2024-01-01 00:00:00"},
        {"meta_id": 3, "post_id": 11, "meta_key": "_end_date", "meta_value": "2025-01-01 00:00:00"},
        {"meta_id": 4, "post_id": 11, "meta_key": "_end_date", "meta_value": "2026-01-01 00:00:00"}])
    usermeta = table(spark, "usermeta", [
        {"umeta_id": 1, "user_id": 101, "meta_key": "billing_address_1", "meta_value": ""},
        {"umeta_id": 2, "user_id": 101, "meta_key": "shipping_address_1", "meta_value": "B"},
        {"umeta_id": 3, "user_id": 102, "meta_key": "billing_phone", "meta_value": "1"},
        {"umeta_id": 4, "user_id": 102, "meta_key": "billing_phone", "meta_value": "2"}])
    rows = {r.Member_ID: r for r in build_members(customers, usermeta, posts, postmeta, SETTINGS).collect()}
    assert rows[1].Plan == "Leave of Absence (LOA)" and rows[1].Membership_Expiration == "2026-01-01 00:00:00"
    assert rows[1].Member_Since == "2019-03-01 00:00:00" and rows[1].Street == "" and rows[1].State == "Illinois"
    assert rows[2].Plan == "Guest" and rows[2].Primary_Phone == "2" and rows[2].State is None
    assert rows[3].Plan is None
    assert rows[4].Plan == "Guest" and rows[4].Street is None and rows[4].Source == "test - 2026-12-01"


def test_order_with_junk_customer_is_kept_once(spark):
    posts = table(spark, "posts", [post(20, "shop_order", status="wc-completed"), post(21, "shop_order", status="wc-Completed")])
    postmeta = table(spark, "postmeta", [
        {"meta_id": 1, "post_id": 20, "meta_key": "_customer_user", "meta_value": "abc"},
        {"meta_id": 2, "post_id": 20, "meta_key": "_order_total", "meta_value": "1.015"}])
    customers = table(spark, "wc_customer_lookup", [{"customer_id": 1, "user_id": 0}])
    rows = build_orders(posts, postmeta, customers).collect()
    assert len(rows) == 1 and rows[0].Member_ID is None and rows[0].Order_Total_Value == Decimal("1.02")
    assert rows[0].Order_Date == "2024-05-01T14:30:05Z" and rows[0].Completed_Date == "2024-05-01"


def _item_tables(spark, original_qty="3"):
    items = table(spark, "woocommerce_order_items", [
        {"order_item_id": 1, "order_item_type": "line_item", "order_id": 20},
        {"order_item_id": 2, "order_item_type": "line_item", "order_id": 30},
        {"order_item_id": 3, "order_item_type": "line_item", "order_id": 30}])
    meta = [{"meta_id": 1, "order_item_id": 1, "meta_key": "_qty", "meta_value": original_qty}]
    for i, item in enumerate([2, 3]):
        meta += [{"meta_id": 10 + 3 * i, "order_item_id": item, "meta_key": "_qty", "meta_value": "-1"},
                 {"meta_id": 11 + 3 * i, "order_item_id": item, "meta_key": "_line_total", "meta_value": "-10"},
                 {"meta_id": 12 + 3 * i, "order_item_id": item, "meta_key": "_refunded_item_id", "meta_value": "1"}]
    return items, table(spark, "woocommerce_order_itemmeta", meta)


def test_refund_state_is_replay_safe(spark):
    items, meta = _item_tables(spark)
    first = it.build_refund_patches(items, meta, spark.createDataFrame([(2,)], "id long")).collect()
    again = it.build_refund_patches(items, meta, spark.createDataFrame([(3,), (1,)], "id long")).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again] == [(1, Decimal("1.00"), Decimal("20.00"), "Refunded")]


def test_refund_adjust_formula(spark):
    schema = "order_item_id long, refunded_item_id long, q decimal(16,2), t decimal(16,2), prior_source string, prior_qty decimal(16,2), prior_amount decimal(16,2)"
    prior = spark.createDataFrame([
        (1, 11, Decimal(-1), Decimal(-10), "target", Decimal(3), None),
        (2, 12, Decimal(-1), Decimal(-10), "target", Decimal(2), Decimal(10)),
        (3, 13, Decimal(-1), Decimal(-10), "none", None, None)], schema)
    out = {r.order_item_id: (r.Item_Quantity, r.Refund_Amount) for r in it.refund_adjust(prior).collect()}
    assert out == {1: (Decimal("2.00"), Decimal("10.00")), 2: (Decimal("1.00"), Decimal("0.00")),
                   3: (Decimal("-1.00"), Decimal("-10.00"))}


def test_variation_inherits_parent_teacher_and_tags(spark):
    posts = table(spark, "posts", [post(5), post(6, "product_variation", parent=5)])
    taxonomy_rows = table(spark, "term_taxonomy", [
        {"term_taxonomy_id": 8, "term_id": 8, "taxonomy": "product_cat", "parent": 248},
        {"term_taxonomy_id": 3, "term_id": 3, "taxonomy": "product_cat", "parent": 248},
        {"term_taxonomy_id": 90, "term_id": 50, "taxonomy": "product_tag", "parent": 0},
        {"term_taxonomy_id": 91, "term_id": 51, "taxonomy": "product_tag", "parent": 0}])
    terms = table(spark, "terms", [{"term_id": 50, "name": "b"}, {"term_id": 51, "name": "a"}])
    rel = table(spark, "term_relationships", [
        {"object_id": 5, "term_taxonomy_id": t} for t in (8, 3, 90, 91)] + [{"object_id": 6, "term_taxonomy_id": 23}])
    lookup = table(spark, "wc_product_meta_lookup", [{"product_id": 6, "stock_quantity": 4.0}])
    rows = build_products(posts, lookup, rel, taxonomy_rows, terms, SETTINGS,
                          spark.createDataFrame([(6,)], "id long")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.Id, r.Tags, r.Category, r.Time, r.Available_Stock) == (3, "a;b", "Classes", "14:30:05", 4.0)


def test_ancestors_end_on_cycles(spark):
    tax = table(spark, "term_taxonomy", [
        {"term_taxonomy_id": 1, "term_id": 1, "parent": 2}, {"term_taxonomy_id": 2, "term_id": 2, "parent": 1},
        {"term_taxonomy_id": 3, "term_id": 3, "parent": 1}])
    pairs = {(r.term_id, r.ancestor_id, r.depth) for r in taxonomy.ancestors(tax).collect()}
    assert pairs == {(1, 2, 1), (2, 1, 1), (1, 1, 2), (2, 2, 2), (3, 1, 1), (3, 2, 2)}


def test_product_root_follows_links_and_stops_on_cycles(spark):
    posts = table(spark, "posts", [post(1), post(2, parent=1), post(3, "product_variation", parent=2),
                                   post(4, parent=5), post(5, parent=4), post(6, parent=99), post(7, parent=7)])
    out = {r.ID: (r.root_id, r.depth) for r in taxonomy.product_root(posts, ("product", "product_variation")).collect()}
    assert out == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (None, None), 5: (None, None), 6: (6, 0), 7: (None, None)}


# -- sinks ---------------------------------------------------------------------------

def test_partial_upsert_keeps_columns_not_supplied(spark, tmp_path):
    target = KeyedTarget(spark, workdir(tmp_path, "products"), PRODUCT_SCHEMA, "Product_Identifier")
    target.seed(spark.createDataFrame([(1, "old", 7.0)], "Product_Identifier long, Name string, Available_Stock double")
                .select("Product_Identifier", "Name", "Available_Stock")
                .select(*[F.col(c) if c in ("Product_Identifier", "Name", "Available_Stock")
                          else F.lit(None).cast(PRODUCT_SCHEMA[c].dataType).alias(c) for c in PRODUCT_SCHEMA.fieldNames()]))
    updates = spark.createDataFrame([(1, "new"), (2, "added")], "Product_Identifier long, Name string")
    first = {r.Product_Identifier: (r.Name, r.Available_Stock) for r in target.upsert(updates).collect()}
    second = {r.Product_Identifier: (r.Name, r.Available_Stock) for r in target.upsert(updates).collect()}
    assert first == second == {1: ("new", 7.0), 2: ("added", None)}
    assert target.version() == 3


def test_chunks_hold_at_most_the_chunk_size(spark):
    df = spark.range(0, 1001, numPartitions=1)
    sizes = sorted(r["count"] for r in chunk_batches(df, 500).groupBy("chunk_id").count().collect())
    assert sizes == [1, 500, 500]


def test_deliver_reports_each_record_once(spark):
    import pandas as pd

    # A made-up receiver for the test: rejects odd ids.
    def receiver(chunk: pd.DataFrame) -> pd.DataFrame:
        bad = chunk["id"] % 2 == 1
        return pd.DataFrame({"id": chunk["id"], "status": bad.map({True: "rejected", False: "accepted"}),
                             "error": bad.map({True: "odd", False: None})})

    out = deliver(spark.range(0, 1234, numPartitions=3), receiver, "id", 100, parallelism=2).collect()
    assert len(out) == 1234 and len({r.id for r in out}) == 1234
    assert sum(r.status == "rejected" for r in out) == 617
    per_chunk = {}
    for r in out:
        per_chunk[r.chunk_id] = per_chunk.get(r.chunk_id, 0) + 1
    assert max(per_chunk.values()) <= 100


def test_empty_log_gives_empty_output_with_schema(spark):
    log = table(spark, "trigger_table", [])
    out = ch.compact(ch.pending(log))
    assert out.count() == 0 and out.columns == ["table_name", "id", "trigger_id", "created_at", "operation", "n_changes"]


def test_code_map_miss_and_null_label(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "c int")
    out = [r.v for r in df.select(map_codes("c", {1: "one"}, null_label="none").alias("v")).collect()]
    assert out == ["one", None, "none"]


def test_times_inside_a_clock_change_are_rendered_as_stored(spark):
    from tidesync.functions.columns import date_text, iso_datetime, time_text

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        at = spark.sql("select timestamp_ntz '2024-03-10 02:30:00' as at")
        assert tuple(at.select(iso_datetime("at"), date_text("at"), time_text("at")).first()) == (
            "2024-03-10T02:30:00Z", "2024-03-10", "02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
