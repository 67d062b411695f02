"""The low-stock changelog and its suppression against a step-by-step walk.

The walk follows the rule literally: per partition, changes in offset
order, one clock, a dict of waiting keys.  Decoding is checked separately,
so the decoded products are the common input.
"""

from __future__ import annotations

from collections import defaultdict

import pytest
from tidemark.operators.tables import low_stock_changes
from tidemark.plans.lowstock import products


def brute_changes(rows):
    prev = {}
    out = []
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is None:
            continue
        k = (r["partition"], r["key"])
        matches = (not r["deleted"]) and r["stock"] < 10
        was = prev.get(k, False)
        prev[k] = matches
        if matches:
            out.append(dict(r, deleted=False))
        elif was:
            out.append(dict(r, id=None, name=None, stock=None, deleted=True))
    return out


def brute_suppress(changes, limit_ms, max_records=None):
    by_part = defaultdict(list)
    for c in changes:
        by_part[c["partition"]].append(c)
    emitted, peak = [], {}
    for part, cs in by_part.items():
        clock, waiting = None, {}
        peak[part] = 0
        for c in sorted(cs, key=lambda c: c["offset"]):
            clock = c["ts_ms"] if clock is None else max(clock, c["ts_ms"])
            if c["key"] in waiting:
                waiting[c["key"]]["last"] = c
            else:
                waiting[c["key"]] = {"deadline": c["ts_ms"] + limit_ms, "last": c}
            due = sorted((w["deadline"], k) for k, w in waiting.items() if w["deadline"] <= clock)
            for _, k in due:
                last = waiting.pop(k)["last"]
                emitted.append((part, k, c["offset"], last["offset"], last["ts_ms"], last["id"],
                                last["name"], last["stock"], last["deleted"]))
            peak[part] = max(peak[part], len(waiting))
    return sorted(emitted), peak


@pytest.fixture(scope="module")
def decoded(spark, sf_mid):
    df = products(spark, sf_mid)
    return df, [r.asDict() for r in df.collect()]


def test_changes_match_walk(decoded):
    df, rows = decoded
    got = sorted(tuple(r) for r in low_stock_changes(df, block_size=64).select(
        "partition", "offset", "key", "ts_ms", "id", "name", "stock", "deleted").collect())
    want = sorted((c["partition"], c["offset"], c["key"], c["ts_ms"], c["id"], c["name"],
                   c["stock"], c["deleted"]) for c in brute_changes(rows))
    assert got == want
