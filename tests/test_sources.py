"""Source readers, schema checks and column mapping helpers."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidesync.functions.mapping import field_mapping, provenance, stamp_constants
from tidesync.sources.external import read_manifest
from tidesync.sources.shop import SchemaMismatch, ShopTables, files_lacking_columns, validate_sources


def test_field_mapping_ignores_absent_sources_and_copies(spark):
    df = spark.createDataFrame([(1, "x", "y")], "a long, b string, c string")
    out = field_mapping(df, {"a": "A", "b": ["B1", "B2"], "missing": "M"})
    assert out.columns == ["A", "B1", "B2"] and tuple(out.first()) == (1, "x", "x")
    assert field_mapping(df, {"a": "A"}, keep_unmapped=True).columns == ["A", "b", "c"]


def test_stamp_constants_and_provenance(spark):
    out = stamp_constants(spark.range(2), {"Member_Status": "Active", "Legacy_Flag": False})
    assert {tuple(r) for r in out.collect()} == {(0, "Active", False), (1, "Active", False)}
    assert provenance("nightly", dt.date(2026, 1, 2)) == "nightly - 2026-01-02"


def test_manifest_reads_from_csv(spark, tmp_path):
    path = tmp_path / "manifest.csv"
    path.write_text("ID,order_item_id\n10,100\n10,101\n11,102\n")
    rows = [tuple(r) for r in read_manifest(spark, str(path)).collect()]
    assert rows == [(10, 100), (10, 101), (11, 102)]


def test_schema_mismatch_fails(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "term_id string, name string").write.parquet(str(tmp_path / "terms.parquet"))
    with pytest.raises(SchemaMismatch):
        ShopTables(spark, str(tmp_path)).table("terms")


def test_validate_sources_counts_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = {r.table_name: r for r in validate_sources(ShopTables(spark, root)).collect()}
    assert len(out) == 12 and out["posts"].row_count > 0 and out["posts"].repeated_keys == 0


@pytest.mark.parametrize("later", ["term_id long, title string, slug string, term_group long",
                                   "term_id string, name string, slug string, term_group long",
                                   "term_id long, name string, term_group long"])
def test_a_later_file_with_another_schema_fails(spark, tmp_path, later):
    path = str(tmp_path / "terms.parquet")
    spark.createDataFrame([], "term_id long, name string, slug string, term_group long").write.parquet(path)
    spark.createDataFrame([], later).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        ShopTables(spark, str(tmp_path)).table("terms")


def test_files_that_lack_columns_are_named(spark, tmp_path):
    path = str(tmp_path / "some terms.parquet")
    for names in (["id", "a", "b"], ["id", "b"], ["b", "a", "id"], ["a"]):
        spark.createDataFrame([], ", ".join(f"{name} long" for name in names)).write.mode("append").parquet(path)
    files = spark.read.parquet(path).inputFiles()
    assert sorted(files_lacking_columns(spark, files, ["id", "a", "b"]).values()) == [["a"], ["b", "id"]]
