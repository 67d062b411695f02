"""The batch jobs write every output they promise, from one read of the log."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tidemark.plans import alerts, fraud, lowstock


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_run_low_stock_alerts(spark, sf_small, tmp_path):
    out = str(tmp_path / "alerts")
    alerts.run_low_stock_alerts(spark, sf_small, out)
    written = spark.read.parquet(out)
    sink = written.where("output = 'sink'")
    assert _rows(alerts.alerts_from_sink(sink)) == _rows(alerts.low_stock_alerts(spark, sf_small))
    assert written.where("output = 'quarantine'").count() == \
        lowstock.product_rejects(spark, sf_small).count()


def test_run_fraud_feed(spark, sf_small, tmp_path):
    out = str(tmp_path / "fraud")
    fraud.run_fraud_feed(spark, sf_small, out)
    written = spark.read.parquet(out)
    sink = written.where("output = 'sink'")
    assert _rows(fraud.feed_from_sink(sink)) == _rows(fraud.fraud_feed(spark, sf_small))
    placed = _rows(sink.select(F.col("source_partition"), F.col("source_offset"), "sink_partition"))
    want = _rows(fraud.keyed_sink_partitions(spark, sf_small).select("partition", "offset", "sink_partition"))
    assert placed == want
    assert written.where("output = 'audit'").count() == fraud.tap_audit(spark, sf_small).count()
    # No output may hold a card number from the (made-up) log.
    cards = {r.cardId for r in fraud.user_events(spark, sf_small).collect() if r.cardId}
    texts = [json.dumps([str(v) for v in r]) for r in written.drop("value").collect()]
    texts += [r.value.decode() for r in sink.collect()]
    assert not any(c in t for c in cards for t in texts)


def test_run_low_stock_table(spark, sf_small, tmp_path):
    out = str(tmp_path / "table")
    lowstock.run_low_stock_table(spark, sf_small, out)
    sink = spark.read.parquet(f"{out}/sink")
    want = lowstock.outgoing_records(lowstock.low_stock_table(spark, sf_small))
    assert _rows(sink.select("source_partition", F.col("key").cast("string"), "emit_offset",
                             F.unix_millis("timestamp"), F.col("value").cast("string"))) == _rows(want)
    assert _rows(spark.read.parquet(f"{out}/product-store")) == \
        _rows(lowstock.table_latest_query(spark, sf_small))
    # Each key's records are in release order within the files that hold them.
    ordered = sink.withColumn("file", F.input_file_name()).collect()
    by_file = {}
    for r in ordered:
        by_file.setdefault(r.file, []).append((r.key, r.source_partition, r.emit_offset))
    for rows in by_file.values():
        assert rows == sorted(rows)
