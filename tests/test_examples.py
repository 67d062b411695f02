"""The application's own example records, through the batch pipelines.

The examples' keys, names and card numbers are kept as the application states
them; none belongs to a real person or product.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tidemark.operators.records import decode_products, decode_user_events
from tidemark.plans.alerts import alerts_from_products
from tidemark.plans.fraud import feed_from_events

RECORDS = "partition int, offset long, key string, ts_ms long, value_text string"


def _records(spark, items):
    return spark.createDataFrame(
        [(0, i, k, 1000 * i, None if v is None else (v if isinstance(v, str) else json.dumps(v)))
         for i, (k, v) in enumerate(items)], RECORDS)


def _alerts(spark, items):
    rows = alerts_from_products(decode_products(_records(spark, items))).orderBy("offset").collect()
    return [(r.key, r.id, r.name, r.stock, r.trendProduct) for r in rows]


def test_low_stock_product_becomes_flagged_risk_product(spark):
    assert _alerts(spark, [("key1", {"id": "1", "name": "LowStockProduct", "stock": 5})]) == [
        ("key1", "1", "LowStockProduct", 5, True)]


def test_high_stock_product_is_filtered_out(spark):
    assert _alerts(spark, [("key2", {"id": "2", "name": "HighStockProduct", "stock": 15})]) == []


def test_every_low_update_alerts(spark):
    items = [("key1", {"id": "1", "name": "ProductA", "stock": s}) for s in (100, 5, 3)]
    assert [a[3] for a in _alerts(spark, items)] == [5, 3]


def test_threshold_edges_and_deletes(spark):
    items = [("k", {"id": "1", "name": "P", "stock": s}) for s in (10, 9, 0, -1)] + [("k", None)]
    # A stock that is missing, empty or the text null reads as 0.
    items += [("k", {"id": "1", "name": "P", **stock}) for stock in ({}, {"stock": ""}, {"stock": "null"})]
    assert [a[3] for a in _alerts(spark, items)] == [9, 0, -1, 0, 0, 0]


def _feed(spark, items):
    events = decode_user_events(_records(spark, items))
    return [tuple(r) for r in feed_from_events(events).orderBy("offset")
            .select("key", "userId", "eventType", "cardId").collect()]


def test_purchase_is_masked_and_rekeyed(spark):
    items = [("key1", {"userId": "user1", "eventType": "purchase", "cardId": "1234-5678-9012"})]
    assert _feed(spark, items) == [("user1", "user1", "purchase", "****")]


def test_only_exact_purchases_pass(spark):
    items = [("k", {"userId": "u", "eventType": t, "cardId": "1111"})
             for t in ("view", "Purchase", "PURCHASE", " purchase", "purchase ", None)]
    assert _feed(spark, items + [("k", None)]) == []


def test_purchase_without_user_or_card(spark):
    items = [("k", {"userId": None, "eventType": "purchase", "cardId": None})]
    assert _feed(spark, items) == [(None, None, "purchase", "****")]


def test_fractional_and_text_stock(spark):
    items = [("k", '{"id":"1","name":"P","stock":9.9}'), ("k", '{"id":"1","name":"P","stock":"7"}'),
             ("k", '{"id":"1","name":"P","stock":"abc"}'), ("k", '{"id":"1","name":"P","stock":10.5}')]
    assert [a[3] for a in _alerts(spark, items)] == [9, 7]
    rows = decode_products(_records(spark, items)).select(F.col("offset")).collect()
    assert [r.offset for r in rows] == [0, 1, 3]
