"""The Spark payload codec against a plain-Python statement of the rules."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.reference_codec import decode as ref_decode
from tidemark.functions.jsoncodec import decode_frame, encode_payload
from tidemark.schemas import PRODUCT_FIELDS, RISK_FIELDS, USER_EVENT_FIELDS

# Hand-made payloads covering every rule, including broken ones.
EDGE_PAYLOADS = [
    None, "null", "  null\n", "nul", "", "   ", "[]",
    '[{"id":"1","name":"a","stock":5}]',
    '{"id":"1","name":"a","stock":5}',
    '  {"id":"1","name":"a","stock":5} \n#eof',
    '{"id":"1","name":"a","stock":5}{"id":"2"}',
    "{'id':'1','name':'x','stock':4}",
    '{"id":"1","name":"a","stoc',
    '{"id":1234,"name":"a","stock":5}',
    '{"id":1.50,"name":1e3,"stock":5}',
    '{"id":-0,"name":12345678901234567890123456789012345678901234,"stock":5}',
    '{"id":7.0,"name":"\\"id\\": 8.0, } \\\\","stock":5, "id" : 9.00 } {"id":1.10}',
    '{"id":7.0,"name":"a","id":"x"}',
    '{"i\\u0064":1.50,"n\\u0061me":"a","stock":5}',
    '{"i\\u0064":1.50,"id":2.50,"\\u006eame":3.0,"st\\u006Fck":5}',
    '{"id":"1","name":"a","stock":""}',
    '{"id":"1","name":"a","stock":"null"}',
    '{"id":"1","name":"a","stock":" "}',
    '{"id":"1","name":"a","stock":"NULL"}',
    '{"userId":1.50,"eventType":-2E+05,"cardId":0.10}',
    '{"id":true,"name":"a","stock":5}',
    '{"id":{"x":1},"name":"a","stock":5}',
    '{"id":["x"],"name":"a","stock":5}',
    '{"id":null,"name":null,"stock":null}',
    '{"id":"1","name":"a"}',
    '{}',
    '{"id":"1","name":"a","stock":"7"}',
    '{"id":"1","name":"a","stock":"-7"}',
    '{"id":"1","name":"a","stock":"abc"}',
    '{"id":"1","name":"a","stock":"9.9"}',
    '{"id":"1","name":"a","stock":9.9}',
    '{"id":"1","name":"a","stock":-9.9}',
    '{"id":"1","name":"a","stock":1e2}',
    '{"id":"1","name":"a","stock":true}',
    '{"id":"1","name":"a","stock":2147483647}',
    '{"id":"1","name":"a","stock":2147483648}',
    '{"id":"1","name":"a","stock":-2147483648}',
    '{"id":"1","name":"a","stock":-2147483649}',
    '{"id":"1","name":"a","stock":2147483647.5}',
    '{"id":"1","name":"a","stock":99999999999999999999999}',
    '{"id":"1","name":"a","stock":"99999999999"}',
    '{"id":"1","name":"a","stock":NaN}',
    '{"id":"1","stock":7,"name":"a","stock":3}',
    '{"id":"1","name":"a","Stock":3}',
    '{"id":"1","name":"a","stock":3,"warehouse":"W"}',
    '{"product":{"id":"1","name":"a","stock":3}}',
    '{\n "id": "1",\n "name": "K\\u00fcche",\n "stock": 27\n}',
    '{"id":"1","name":"  spaced  ","stock":0}',
    '{"id":"1","name":"Größe","stock":-1}',
    '{"id":"1","name":"a","stock":5,}',
    '{"id":"1","name":"a","stock":05}',
    '{"id":"1","name":"a","stock":"0000000000000000000000000007"}',
    '{"id":"1","name":"a","stock":"-0000000000000000000000000007"}',
    '{"id":"1","name":"a","stock":"99999999999999999999999999"}',
    '{"id":"1","name":"a","stock":5,"trendProduct":false}',
    '{"id":"1","name":"a","stock":5,"trendProduct":"true"}',
    '{"id":"1","name":"a","stock":5,"trendProduct":null}',
    '{"id":"1","name":"a","stock":5,"isTrendProduct":true}',
    '{"userId":"u1","eventType":"purchase","cardId":"1234-5678"}',
    '{"userId":1000000042,"eventType":" purchase","cardId":null}',
    '{"userId":"u1","eventType":"purchase","cardId":{"last4":"1234"}}',
    '{"userId":"u1","eventType":"purchase"}',
]


def _spark_decode(spark, payloads, fields):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, t string")
    out = decode_frame(df, "t", fields).orderBy("i").collect()
    return [(r.d.status, None if r.d.status != "value" else
             {n: r.d[n] for n, _ in fields}) for r in out]


@pytest.mark.parametrize("fields", [PRODUCT_FIELDS, RISK_FIELDS, USER_EVENT_FIELDS],
                         ids=["product", "risk", "user"])
def test_edge_payloads_match_reference(spark, fields):
    got = _spark_decode(spark, EDGE_PAYLOADS, fields)
    for payload, actual in zip(EDGE_PAYLOADS, got):
        raw = None if payload is None else payload.encode("utf-8")
        assert actual == ref_decode(raw, fields), payload


@pytest.mark.parametrize("table,fields", [
    ("product_records", PRODUCT_FIELDS),
    ("user_records", USER_EVENT_FIELDS),
    ("risk_records", RISK_FIELDS),
])
@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
def test_table_payloads_match_reference(spark, request, folder, table, fields):
    root = request.getfixturevalue(folder)
    values = pq.read_table(f"{root}/{table}.parquet", columns=["value"]).column("value").to_pylist()
    texts = [None if v is None else v.decode("utf-8") for v in values]
    got = _spark_decode(spark, texts, fields)
    for raw, actual in zip(values, got):
        assert actual == ref_decode(raw, fields), raw


def test_every_reject_has_a_reason(spark):
    got = spark.createDataFrame([(p,) for p in EDGE_PAYLOADS], "t string")
    got = decode_frame(got, "t", PRODUCT_FIELDS)
    assert got.where("(d.status = 'reject') != (d.reason is not null)").count() == 0


def test_encode_writes_nulls_and_round_trips(spark):
    df = spark.createDataFrame([("1", None, 5), ('q"uote\\', "Größe", -1)],
                               "id string, name string, stock int")
    rows = df.select(encode_payload([("id", F.col("id")), ("name", F.col("name")),
                                     ("stock", F.col("stock")),
                                     ("trendProduct", F.lit(True))]).alias("j")).collect()
    parsed = [json.loads(r.j) for r in rows]
    assert parsed[0] == {"id": "1", "name": None, "stock": 5, "trendProduct": True}
    assert parsed[1] == {"id": 'q"uote\\', "name": "Größe", "stock": -1, "trendProduct": True}
