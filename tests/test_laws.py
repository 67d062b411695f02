"""Laws tying the table operators together, on whole test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.operators.tables import latest_per_key
from tidemark.plans import lowstock


@pytest.mark.parametrize("folder", ["odd_dir", "sf_mid"])
def test_latest_change_equals_low_stock_snapshot(spark, request, folder):
    root = request.getfixturevalue(folder)
    changes = lowstock.table_filter(spark, root)
    latest = latest_per_key(changes, ["id", "name", "stock"]).select(
        "partition", "key", "id", "name", "stock", "offset", "ts_ms")
    snapshot = lowstock.low_stock_snapshot_query(spark, root).drop("trendProduct")
    assert sorted(map(tuple, latest.collect()), key=repr) == \
        sorted(map(tuple, snapshot.collect()), key=repr)


@pytest.mark.parametrize("folder", ["odd_dir", "sf_mid"])
def test_episodes_account_for_every_change(spark, request, folder):
    root = request.getfixturevalue(folder)
    changes = lowstock.table_filter(spark, root)
    eps = lowstock.low_stock_episodes(spark, root)
    totals = eps.agg(F.sum("updates"), F.count("end_offset")).first()
    assert totals[0] == changes.where(~F.col("deleted")).count()
    assert totals[1] == changes.where(F.col("deleted")).count()


def test_suppressed_rows_are_changes(spark, sf_mid):
    changes = lowstock.table_filter(spark, sf_mid).select("partition", "offset")
    out = lowstock.suppress_time_limit(spark, sf_mid)
    assert out.join(changes, ["partition", "offset"], "left_anti").count() == 0
    assert out.where(F.col("emit_offset") < F.col("offset")).count() == 0
