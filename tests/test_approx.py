"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from tidesync import jobs

from .helpers import duckdb_rows


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_changed_keys_within_five_percent(spark, root):
    exact = {(t, m): (n, d) for t, m, n, d in duckdb_rows(
        "SELECT table_name, date_trunc('month', created_at)::DATE, count(*), count(DISTINCT id) "
        "FROM trigger_table GROUP BY ALL", root)}
    got = {(r.table_name, r.month): r for r in jobs.approx_changed_keys(spark, root).collect()}
    assert set(got) == set(exact)
    for k, (n, d) in exact.items():
        assert got[k].n_rows == n
        assert abs(got[k].est_distinct_ids - d) <= 0.05 * d
