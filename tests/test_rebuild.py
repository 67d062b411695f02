"""Purchase bursts, the repartitioned log and the product history against row-by-row models."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.log_model import murmur2, records
from tidemark.operators.ordered import number_in_order
from tidemark.plans import bursts, rebuild
from tidemark.plans.lowstock import products
from tidemark.sources.logs import read_log


@pytest.fixture(scope="module", params=["odd_dir", "sf_small"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(df):
    return Counter(map(tuple, df.collect()))


def modelled_bursts(purchases, gap):
    found = []
    for user, bought in purchases.items():
        last = None
        for ts, card in sorted(bought, key=lambda p: p[0]):
            if last is None or ts - last > gap:
                found.append([user, ts, ts, 0, set()])
            last = found[-1][2] = ts
            found[-1][3] += 1
            found[-1][4] |= set() if card is None else {card.replace(" ", "").replace("-", "")}
    return Counter((user, start, end, n, len(cards)) for user, start, end, n, cards in found)


def test_purchase_bursts(spark, folder):
    by_user, before = defaultdict(list), {}
    for r in records(folder, "user_records"):
        same = r["raw_key"] is not None and before.get(r["partition"]) == (r["offset"] - 1, r["raw_key"], r["raw"])
        before[r["partition"]] = (r["offset"], r["raw_key"], r["raw"])
        if r["status"] == "value" and r["eventType"] == "purchase" and r["userId"] is not None and not same:
            by_user[r["userId"]].append((r["ts_ms"], r["cardId"]))
    assert rows(bursts.purchase_bursts(spark, folder)) == modelled_bursts(by_user, 600_000)


def test_bursts_end_only_beyond_the_gap(spark):
    # Made-up purchases: exactly the gap apart, one beyond it, and equal times.
    times = [0, 600_000, 1_200_001, 1_200_001, 9_000_000]
    bought = {"u": [(ts, f"1-{n % 2}") for n, ts in enumerate(times)], "v": [(5, None)]}
    frame = spark.createDataFrame([(u, ts, c) for u, p in bought.items() for ts, c in p], "userId string, ts_ms long, cardId string")
    for stretch in (7, 700_000, 10 ** 9):
        assert rows(bursts.bursts(frame, stretch_ms=stretch)) == modelled_bursts(bought, 600_000)


def test_repartitioned_log(spark, folder, tmp_path):
    clocks, merged = {}, defaultdict(list)
    log = {(r["partition"], r["offset"]): r for r in pq.read_table(f"{folder}/product_records.parquet").to_pylist()}
    for (partition, offset), r in sorted(log.items()):
        clocks[partition] = max(clocks.get(partition, r["timestamp"]), r["timestamp"])
        to = partition % 8 if r["key"] is None else (murmur2(r["key"]) & 0x7FFFFFFF) % 8
        merged[to].append((clocks[partition], partition, offset))
    want = Counter((p, o, to, n) for to, rows_of in merged.items() for n, (_, p, o) in enumerate(sorted(rows_of)))
    out = f"{tmp_path}/log"
    found = rebuild.repartition_product_topic(spark, folder, out)
    assert rows(found.select("partition", "offset", "new_partition", "new_offset")) == want
    for r in found.collect():
        assert (r.key, r.value) == tuple(None if v is None else bytearray(v) for v in
                                         (log[r.partition, r.offset]["key"], log[r.partition, r.offset]["value"]))
    placed = spark.read.parquet(out).select("new_partition", "new_offset", "_metadata.file_name", "_metadata.row_index")
    for to in merged:
        met = sorted((r.file_name, r.row_index, r.new_offset) for r in placed.collect() if r.new_partition == to)
        assert [offset for *_, offset in met] == list(range(len(met)))


def test_small_blocks_change_nothing(spark, sf_small):
    log = read_log(spark, f"{sf_small}/product_records.parquet")
    columns = ["partition", "offset", "new_partition", "new_offset"]
    assert rows(rebuild.repartitioned(log, block_size=7).select(*columns)) == rows(rebuild.repartitioned(log).select(*columns))
    decoded = products(spark, sf_small)
    assert rows(rebuild.versions(decoded, block_size=7)) == rows(rebuild.versions(decoded))
    numbers = spark.range(100).selectExpr("id % 3 AS g", "-id AS o", "if(id % 2 = 0, null, 1) AS x")
    assert rows(number_in_order(numbers, "x", ["o"], "n").select("x", "n")) == Counter((x, n) for x in (None, 1) for n in range(50))


def test_product_history(spark, folder):
    want, opened = Counter(), {}
    for r in records(folder, "product_records"):
        if r["status"] == "reject" or r["key"] is None:
            continue
        place, values = (r["partition"], r["key"]), (r["id"], r["name"], r["stock"])
        version = opened.get(place)
        if version and r["status"] == "value" and version[2:5] == values:
            opened[place] = version[:-1] + (version[-1] + 1,)
            continue
        if version:
            want[version[:7] + (r["offset"], r["ts_ms"]) + version[7:]] += 1
            del opened[place]
        if r["status"] == "value":
            opened[place] = place + values + (r["offset"], r["ts_ms"], 1)
    want.update(version[:7] + (None, None) + version[7:] for version in opened.values())
    assert rows(rebuild.product_history(spark, folder)) == want
