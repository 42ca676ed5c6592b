"""Targets stored by key range: what a write rewrites, and how updates are merged."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from tidesync import jobs, upkeep
from tidesync.sinks.targets import KeyedTarget
from tidesync.sources.shop import ShopTables

SCHEMA = StructType().add("id", LongType()).add("name", StringType()).add("price", DoubleType())


def rows(df) -> dict:
    return {r.id: (r.name, r.price) for r in df.collect()}


@pytest.fixture
def target(spark, tmp_path):
    target = KeyedTarget(spark, str(tmp_path / "target"), SCHEMA, "id", range_keys=10)
    target.seed(spark.createDataFrame([(i, f"n{i}", 1.0) for i in range(1, 40)], SCHEMA))
    return target


def test_an_upsert_rewrites_only_the_ranges_of_its_keys(spark, target):
    before = dict(target._latest()[1])
    state = rows(target.upsert(spark.createDataFrame([(12, "new"), (55, None)], "id long, name string")))
    after = dict(target._latest()[1])
    assert {r for r in after if after[r] != before.get(r)} == {1, 5}
    assert state == {i: (f"n{i}", 1.0) for i in range(1, 40)} | {12: ("new", 1.0), 55: (None, None)}
    reopened = KeyedTarget(spark, target.path, SCHEMA, "id")
    assert reopened.version() == 2 and rows(reopened.current()) == state and reopened.range_keys == 10


def test_several_updates_make_one_version(spark, target):
    names = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    prices = spark.createDataFrame([(2, None), (3, 5.0)], "id long, price double")
    last = spark.createDataFrame([(2, "c")], "id long, name string")
    state = rows(target.upsert(names, prices, last))
    assert (state[1], state[2], state[3]) == (("a", 1.0), ("c", None), ("n3", 5.0)) and target.version() == 2


def test_repeated_keys_need_an_order(spark, target):
    load = spark.createDataFrame([(1, "late", None, 9), (1, "early", 2.0, 3), (2, "only", 4.0, 1)],
                                 "id long, name string, price double, at long")
    with pytest.raises(PySparkException, match="several updates without an order for key 1"):
        target.upsert(load.drop("at"))
    assert target.version() == 1
    assert rows(target.upsert(load, order_by="at"))[1] == ("late", None)
    assert rows(target.upsert(load, order_by="at", ignore_nulls=True))[1] == ("late", 2.0)


def test_removed_and_appended_records(spark, target):
    assert set(rows(target.remove(spark.createDataFrame([(i,) for i in range(1, 10)] + [(99,)], "id long")))) == set(range(10, 40))
    state = target.append(spark.createDataFrame([(15, "again")], "id long, name string"))
    assert state.count() == 31 and state.where("id = 15").count() == 2
    assert {r.folder.rsplit("=", 1)[1] for r in target.unused_folders(keep=2).collect()} == {"0"}
    empty = target.remove(state.select("id"))
    assert empty.count() == 0 and rows(target.upsert(spark.createDataFrame([(7, "x")], "id long, name string"))) == {7: ("x", None)}


def test_pruned_targets_have_sources_and_stay_pruned(spark, data_dir, tmp_path):
    root, folder = f"{data_dir}/odd", str(tmp_path)
    t = ShopTables(spark, root)
    gone = {(name, r[0]) for name, diff, key in (
        ("member", jobs.member_target_diff, "Member_ID"), ("order", jobs.order_target_diff, "Order_Number"),
        ("order_item", jobs.reconcile_order_items, "Order_Item_ID"))
        for r in diff(spark, root).where("issue = 'missing_in_source'").select(key).collect()}
    orders = {i for name, i in gone if name == "order"}
    children = {("order_item", r[0]) for r in t.crm_order_items.select("Order_Item_ID__c", "Parent_Order_Number__c").collect()
                if r[1] in orders} - gone
    removed = {(r.object, r.record_id): r.reason for r in upkeep.prune_targets(spark, root, folder).collect()}
    assert gone and removed == dict.fromkeys(gone, "source") | dict.fromkeys(children, "parent")
    left = upkeep.crm_target(spark, t, "crm_orders", folder).current()
    assert left.count() == t.crm_orders.count() - len(orders)
    assert not {r[0] for r in left.select("Member_ID__c").collect()} & {i for name, i in gone if name == "member"}
    assert upkeep.prune_targets(spark, root, folder).count() == 0
