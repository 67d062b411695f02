"""Physical plans: the stateless jobs stay narrow, pruned and JVM-only."""

from __future__ import annotations

import re

import pytest

from tidemark.plans import alerts, fraud, lowstock


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:\s|$)", plan)


@pytest.mark.parametrize("query", [alerts.low_stock_alerts, fraud.fraud_feed])
def test_stateless_jobs_have_one_shuffle_and_no_python(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", plan)
    assert len(exchanges) == 1
    kind, keys = exchanges[0]
    assert kind == "hashpartitioning" and keys.startswith("partition#") and "offset#" in keys
    assert "Python" not in plan and "ArrowEval" not in plan
    for schema in _read_schemas(plan):
        assert "headers" not in schema and "topic" not in schema


def test_feed_never_reads_the_record_key(spark, sf_small):
    # The feed is keyed by user id, so the source key column is pruned.
    for schema in _read_schemas(_plan(fraud.fraud_feed(spark, sf_small))):
        assert "key:" not in schema


def test_filters_run_before_the_shuffle(spark, sf_small):
    plan = _plan(alerts.low_stock_alerts(spark, sf_small))
    assert plan.index("Exchange") < plan.index("Filter")  # deeper in the tree = later in the text


def test_payload_is_parsed_once(spark, sf_small):
    plan = _plan(lowstock.products(spark, sf_small))
    assert plan.count("from_json(") == 1
    # The key listing shows under its implementation name in physical plans.
    assert len(re.findall(r"json_?object_?keys", plan, re.IGNORECASE)) == 1
