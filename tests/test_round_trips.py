"""Text renderings read back to the records they came from."""

from __future__ import annotations

import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tidesync import jobs
from tidesync.sinks.delivery import write_csv
from tidesync.sources.shop import ShopTables


def test_chunks_cover_every_item_once_within_the_size(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    chunks = jobs.chunk_batches(spark, root)
    n_items = ShopTables(spark, root).woocommerce_order_items.count()
    assert chunks.count() == n_items == chunks.select("order_item_id").distinct().count()
    assert chunks.groupBy("chunk_id").count().agg(F.max("count")).first()[0] <= 500


def test_csv_files_read_back_to_the_records(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    rendered = jobs.blank_nulls(spark, root)
    path = str(tmp_path / "members_csv")
    write_csv(rendered, path)
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .schema(rendered.schema).csv(path))
    back = back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in back.columns])
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rendered.collect())
    header = next(p for p in os.listdir(path) if p.endswith(".csv"))
    with open(os.path.join(path, header), newline="") as f:
        assert f.readline().rstrip("\n") == ",".join(rendered.columns)
