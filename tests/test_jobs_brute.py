"""Every decode-based query against a row-by-row model of the same logs."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from tests.log_model import murmur2, records
from tests.test_lowstock_brute import brute_changes
from tidemark.plans import alerts, fraud, lowstock

FOLDERS = ["odd_dir", "sf_small"]


@pytest.fixture(scope="module", params=FOLDERS)
def model(request):
    folder = request.getfixturevalue(request.param)
    return folder, {t: records(folder, t) for t in
                    ("product_records", "user_records", "risk_records")}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def srt(xs):
    return sorted(xs, key=repr)


def test_decode_and_rejects_cover_every_record(spark, model):
    folder, m = model
    prods = m["product_records"]
    want = [(r["partition"], r["offset"], r["key"], r["ts_ms"], r["id"], r["name"], r["stock"],
             r["status"] == "delete") for r in prods if r["status"] != "reject"]
    assert rows(lowstock.products(spark, folder)) == srt(want)
    bad = rows(lowstock.product_rejects(spark, folder).select("partition", "offset"))
    assert bad == srt((r["partition"], r["offset"]) for r in prods if r["status"] == "reject")
    assert all(r.reason for r in lowstock.product_rejects(spark, folder).collect())


def test_low_stock_alerts(spark, model):
    folder, m = model
    want = [(r["partition"], r["offset"], r["key"], r["ts_ms"], r["id"], r["name"], r["stock"], True)
            for r in m["product_records"] if r["status"] == "value" and r["stock"] < 10]
    assert rows(alerts.low_stock_alerts(spark, folder)) == srt(want)
    encoded = alerts.encode_risk_products(spark, folder).collect()
    assert len(encoded) == len(want)
    by_pos = {(w[0], w[1]): w for w in want}
    for e in encoded:
        w = by_pos[(e.partition, e.offset)]
        assert json.loads(e.value_text) == {"id": w[4], "name": w[5], "stock": w[6],
                                            "trendProduct": True}
        assert e.key == w[2]


def _events(m):
    return [r for r in m["user_records"] if r["status"] != "reject"]


def test_fraud_feed_and_encoding(spark, model):
    folder, m = model
    want = [(r["partition"], r["offset"], r["ts_ms"], r["userId"], r["userId"], "purchase", "****")
            for r in _events(m) if r["status"] == "value" and r["eventType"] == "purchase"]
    assert rows(fraud.fraud_feed(spark, folder)) == srt(want)
    for e in fraud.encode_user_events(spark, folder).collect():
        assert json.loads(e.value_text) == {"userId": e.key, "eventType": "purchase",
                                            "cardId": "****"}


def test_audit_fan_out_and_single_field_operators(spark, model):
    folder, m = model
    ev = _events(m)
    audit = [(r["partition"], r["offset"], r["key"], r["ts_ms"], r["userId"], r["eventType"],
              None if r["cardId"] is None else "****", r["status"] == "delete") for r in ev]
    assert rows(fraud.tap_audit(spark, folder)) == srt(audit)
    feed = [("feed", r["partition"], r["offset"], r["userId"], r["userId"], "purchase", "****")
            for r in ev if r["status"] == "value" and r["eventType"] == "purchase"]
    branch_audit = [("audit", a[0], a[1], a[2], a[4], a[5], a[6]) for a in audit]
    assert rows(fraud.fan_out(spark, folder)) == srt(feed + branch_audit)
    values = [r for r in ev if r["status"] == "value"]
    assert rows(fraud.mask_cards(spark, folder)) == srt(
        (r["partition"], r["offset"], r["key"], r["ts_ms"], r["userId"], r["eventType"], "****")
        for r in values)
    assert rows(fraud.rekey_by_user(spark, folder)) == srt(
        (r["partition"], r["offset"], r["userId"], r["key"], r["ts_ms"], r["userId"],
         r["eventType"], r["cardId"]) for r in values)
    assert rows(fraud.filter_purchases(spark, folder)) == srt(
        (r["partition"], r["offset"], r["key"], r["ts_ms"], r["userId"], r["eventType"], r["cardId"])
        for r in values if r["eventType"] == "purchase")


def test_user_event_rejects_hide_payload(spark, model):
    folder, m = model
    want = [(r["partition"], r["offset"], r["key"], r["ts_ms"], len(r["raw"].decode("utf-8")))
            for r in m["user_records"] if r["status"] == "reject"]
    got = fraud.user_event_rejects(spark, folder)
    assert rows(got.select("partition", "offset", "key", "ts_ms", "value_chars")) == srt(want)
    assert "value_text" not in got.columns


def test_sink_partitions_and_load(spark, model):
    folder, m = model
    feed = [r for r in _events(m) if r["status"] == "value" and r["eventType"] == "purchase"]
    got = {(r.partition, r.offset): (r.key, r.sink_partition)
           for r in fraud.keyed_sink_partitions(spark, folder).collect()}
    per = defaultdict(Counter)
    nulls = 0
    for r in feed:
        key, part = got[(r["partition"], r["offset"])]
        assert 0 <= part < 6
        if key is not None:
            assert part == (murmur2(key.encode("utf-8")) & 0x7FFFFFFF) % 6
            per[part][key] += 1
        else:
            nulls += 1
    want = []
    for part, counts in per.items():
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        total = sum(counts.values())
        want.append((part, total, len(counts), top[0], top[1] / total))
    if nulls:
        want.append((None, nulls, 0, None, None))
    assert rows(fraud.sink_partition_load(spark, folder)) == srt(want)


def _latest(recs, fields):
    latest = {}
    for r in recs:
        if r["key"] is not None and r["status"] != "reject":
            latest[(r["partition"], r["key"])] = r
    return {k: r for k, r in latest.items() if r["status"] != "delete"}


def test_tables(spark, model):
    folder, m = model
    latest = _latest(m["product_records"], None)
    want = [(p, k, r["id"], r["name"], r["stock"], r["offset"], r["ts_ms"]) for (p, k), r in latest.items()]
    assert rows(lowstock.table_latest_query(spark, folder)) == srt(want)
    low = [w + (True,) for w in want if w[4] < 10]
    assert rows(lowstock.low_stock_snapshot_query(spark, folder)) == srt(low)
    risk = _latest(m["risk_records"], None)
    assert rows(lowstock.risk_table_latest(spark, folder)) == srt(
        (p, k, r["id"], r["name"], r["stock"], r["trendProduct"], r["offset"], r["ts_ms"])
        for (p, k), r in risk.items())


def _product_rows(m):
    return [dict(r, deleted=r["status"] == "delete") for r in m["product_records"]
            if r["status"] != "reject"]


def test_episodes(spark, model):
    folder, m = model
    changes = brute_changes(_product_rows(m))
    eps, open_ep = [], {}
    for c in changes:
        k = (c["partition"], c["key"])
        if not c["deleted"]:
            e = open_ep.setdefault(k, {"start": c, "updates": 0, "min": c["stock"]})
            e["updates"] += 1
            e["min"] = min(e["min"], c["stock"])
        else:
            e = open_ep.pop(k)
            eps.append((k[0], k[1], e["start"]["offset"], e["start"]["ts_ms"], c["offset"],
                        c["ts_ms"], e["updates"], e["min"]))
    for k, e in open_ep.items():
        eps.append((k[0], k[1], e["start"]["offset"], e["start"]["ts_ms"], None, None,
                    e["updates"], e["min"]))
    assert rows(lowstock.low_stock_episodes(spark, folder)) == srt(eps)
