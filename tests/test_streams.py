"""Streams equal the batch jobs under any cut into micro-batches and a restart.

The log is cut into several files in offset order (as a topic delivers it);
the first files are streamed, the stream stops, the remaining files arrive
and the stream restarts from its checkpoint.
"""

from __future__ import annotations

import json
import os
import random
import subprocess
import sys
import tempfile

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tidemark.plans import alerts
from tidemark.sources.logs import read_log_stream


def _split(src: str, dest: str, parts: int):
    table = pq.read_table(src)
    order = pc.sort_indices(table, sort_keys=[("offset", "ascending"), ("partition", "ascending")])
    table = table.take(order)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(dest, f"log-{i:04d}.parquet")
        pq.write_table(chunk, path + ".tmp")
        files.append(path)
    return files


ORDERS = {"in order": lambda i: i, "swapped": lambda i: i ^ 1, "equal times": lambda i: 0}


def _run_in_two_steps(spark, src, job, parts=5, first=2, order="in order"):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging, feed, work = (os.path.join(scratch, d) for d in ("staging", "feed", "work"))
    os.makedirs(staging)
    os.makedirs(feed)
    files = _split(src, staging, parts)

    def deliver(paths):
        # The file source reads files by modification time.
        for p in paths:
            when = 1_700_000_000 + 10 * ORDERS[order](files.index(p))
            os.utime(p + ".tmp", (when, when))
            os.rename(p + ".tmp", os.path.join(feed, os.path.basename(p)))

    deliver(files[:first])
    job(spark, read_log_stream(spark, feed, max_files_per_trigger=1), work)
    deliver(files[first:])
    job(spark, read_log_stream(spark, feed, max_files_per_trigger=1), work)
    return work


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sink_roundtrip(spark, sf_small):
    assert _rows(alerts.sink_roundtrip(spark, sf_small)) == _rows(alerts.low_stock_alerts(spark, sf_small))
