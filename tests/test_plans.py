"""Plan shape checks: work stays in the JVM, filters reach the scans, nothing is cartesian."""

from __future__ import annotations

import os

import pytest

from tidesync import jobs

SHAPE_JOBS = ["compact_changes", "eav_pivot_max", "eav_pivot_last", "full_refund_state", "reconcile_order_items",
              "join_via_attribute", "approx_top_products", "churn_top_keys", "change_backlog", "dangling_changes"]


@pytest.fixture(autouse=True)
def long_metadata(spark):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SHAPE_JOBS)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_pending_filter_reaches_the_log_scan(spark, data_dir):
    plan = _plan(jobs.pending_changes(spark, os.path.join(data_dir, "sf0.001"), "posts"))
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line][0]
    assert "is_processed" in pushed.split("PushedFilters")[1] and "EqualTo(table_name,posts)" in pushed


def test_attribute_pivot_reads_only_wanted_keys(spark, data_dir):
    plan = _plan(jobs.eav_pivot_max(spark, os.path.join(data_dir, "sf0.001")))
    assert "In(meta_key, [_created_via,_customer_user,_order_total,_payment_method,_transaction_id]" in plan


def test_member_build_scans_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.first_present(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "usermeta" in line]
    assert scans and all("session_tokens" not in s for s in scans)


def test_repeated_attribute_keys_are_found_without_hashing_every_row(spark):
    from tidesync.operators.eav import duplicate_keys

    rows = [(1, "a", "x"), (1, "a", None), (1, "a", "x"), (1, "b", "x"), (1, None, None), (1, None, None), (2, "a", "x"),
            (None, "c", "y"), (None, "c", "z")]
    found = duplicate_keys(spark.createDataFrame(rows, "owner long, meta_key string, meta_value string"), "m", "owner")
    assert {tuple(r) for r in found.collect()} == {("m", 1, "a", 3, 2), ("m", 1, None, 2, 1), ("m", None, "c", 2, 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # The plan lists the last step first: rows of keys written once are gone before the aggregation.
    assert plan.index("Aggregate") < plan.index("Filter (n_rows") < plan.index("Window")


def test_unchanged_rows_are_dropped_before_the_shuffle(spark):
    from tidesync.operators.changes import FILTER_WORDS, changed_rows

    far = 64 * FILTER_WORDS
    keys = [-65, -64, -1, 0, 1, 63, 64, 65, 5, 5 + far, None]
    table = spark.createDataFrame([(k, str(k)) for k in keys], "key long, value string")
    ids = spark.createDataFrame([(-64,), (63,), (64,), (64,), (5,), (7,), (None,)], "id long")
    found = changed_rows(table, "key", ids)
    # The row that shares a bit of the filter with id 5 goes in the exact join.
    assert sorted(tuple(r) for r in found.collect()) == [(-64, "-64"), (5, "5"), (63, "63"), (64, "64")]
    plan = changed_rows(spark.range(1000).withColumnRenamed("id", "key"), "key", ids.hint("shuffle_merge"))
    steps = plan._jdf.queryExecution().optimizedPlan().toString().split("\n")
    semi = [i for i, step in enumerate(steps) if "Join LeftSemi" in step]
    assert len(semi) == 2 and "rightHint=(strategy=broadcast)" in steps[semi[1]]
