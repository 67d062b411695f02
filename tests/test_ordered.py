"""Blocked ordered scans equal a plain sequential scan for any block size."""

from __future__ import annotations

import random

import pytest

from tidemark.operators.ordered import (
    first_position_at_or_above,
    previous_in_group,
    running_in_group,
)


def _rows(seed=7, n=300):
    rnd = random.Random(seed)
    rows = []
    for pos in range(n):
        g = rnd.choice(["a", "b", "b", "b", None]) if pos % 5 else "b"
        rows.append((rnd.randint(0, 2), g, pos * 3 + rnd.randint(0, 2), rnd.randint(-50, 50)))
    return rows


SCHEMA = "part int, g string, pos long, v long"


@pytest.mark.parametrize("block", [1, 4, 17, 1 << 20])
def test_previous_in_group(spark, block):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.part, r.pos): (r.prev_pos, r.prev_v) for r in
           previous_in_group(df, ["part", "g"], "pos", ["v"], block_size=block).collect()}
    last = {}
    want = {}
    for part, g, pos, v in sorted(rows, key=lambda r: r[2]):
        want[(part, pos)] = last.get((part, g), (None, None))
        last[(part, g)] = (pos, v)
    assert got == want


@pytest.mark.parametrize("block", [1, 5, 1 << 20])
@pytest.mark.parametrize("how,inclusive", [("max", True), ("max", False), ("sum", True), ("min", False)])
def test_running_in_group(spark, block, how, inclusive):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.part, r.pos): r.out for r in running_in_group(
        df, ["part"], "pos", "v", "out", how=how, inclusive=inclusive, block_size=block).collect()}
    fn = {"max": max, "min": min, "sum": sum}[how]
    want = {}
    for part, _, pos, _ in rows:
        seen = [v for p2, _, q, v in rows if p2 == part and (q <= pos if inclusive else q < pos)]
        want[(part, pos)] = fn(seen) if seen else None
    assert got == want


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_first_position_at_or_above(spark, width):
    rnd = random.Random(11)
    points = [(rnd.randint(0, 1), rnd.randint(0, 60), i) for i in range(80)]
    queries = [(rnd.randint(0, 1), rnd.randint(-5, 70), 1000 + i) for i in range(60)]
    p = spark.createDataFrame(points, "part int, val long, pos long")
    q = spark.createDataFrame(queries, "part int, t long, qid long")
    got = {r.qid: r.hit for r in first_position_at_or_above(
        p, q, ["part"], "val", "pos", "t", "hit", width).collect()}
    want = {}
    for part, t, qid in queries:
        hits = [pos for pp, val, pos in points if pp == part and val >= t]
        want[qid] = min(hits) if hits else None
    assert got == want
