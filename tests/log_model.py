"""A plain-Python model of the logs for brute-force checks of the jobs.

Rows are read with pyarrow, each (partition, offset) kept once, payloads
decoded with the reference codec.  Everything here is a direct, row-by-row
statement of what a query returns.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from tests.reference_codec import decode
from tidemark.schemas import PRODUCT_FIELDS, RISK_FIELDS, USER_EVENT_FIELDS

FIELDS = {"product_records": PRODUCT_FIELDS, "user_records": USER_EVENT_FIELDS,
          "risk_records": RISK_FIELDS}


def _ms(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1000)


def records(folder: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        pos = (r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        status, values = decode(r["value"], FIELDS[table])
        out.append({
            "partition": r["partition"], "offset": r["offset"],
            "key": None if r["key"] is None else r["key"].decode("utf-8"),
            "ts_ms": _ms(r["timestamp"]), "raw": r["value"], "raw_key": r["key"],
            "status": status, **(values or {n: None for n, _ in FIELDS[table]}),
        })
    return sorted(out, key=lambda r: (r["partition"], r["offset"]))


def in_force(folder: str, topic: str) -> dict[int, int]:
    best = {}
    for c in pq.read_table(f"{folder}/committed_offsets.parquet").to_pylist():
        if c["application_id"] != "product-streams-app" or c["topic"] != topic:
            continue
        order = (c["commit_time"], c["committed_offset"])
        if c["partition"] not in best or order > best[c["partition"]][0]:
            best[c["partition"]] = (order, c["committed_offset"])
    return {p: v[1] for p, v in best.items()}


def murmur2(data: bytes) -> int:
    """32-bit murmur2 as keyed producers use it (signed result)."""
    m, r = 0x5BD1E995, 24
    length = len(data)
    h = (0x9747B28C ^ length) & 0xFFFFFFFF
    for i in range(length // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> r
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    tail = length % 4
    base = length - tail
    if tail >= 3:
        h ^= data[base + 2] << 16
    if tail >= 2:
        h ^= data[base + 1] << 8
    if tail >= 1:
        h ^= data[base]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h - (1 << 32) if h >= 1 << 31 else h
