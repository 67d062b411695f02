"""Low-stock alerts: every product update with stock below the threshold.

Stateless and shuffle-free after de-duplicating replayed log rows: decode,
filter, flag, encode.  Each alert keeps the source record's key, timestamp
and position, so per-partition order survives to the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.jsoncodec import encode_payload
from tidemark.functions.partitioner import sink_partition
from tidemark.operators.records import (
    PRODUCT_FIELDS,
    decode_products,
    filter_low_stock,
    to_risk_product,
    with_decoded,
)
from tidemark.schemas import LOW_STOCK_BELOW, RISK_TOPIC
from tidemark.session import new_work_dir
from tidemark.sources.logs import distinct_positions, keyed_records, read_log, table_path
from tidemark.sources.sinks import SINK_PARTITIONS, in_key_order, write_by_output

ALERT_COLUMNS = ["partition", "offset", "key", "ts_ms", "id", "name", "stock", "trendProduct"]


def product_records(spark: SparkSession, root: str, once: bool = True) -> DataFrame:
    """The bo-product log as keyed records (each position once unless ``once`` is false)."""
    return keyed_records(read_log(spark, table_path(root, "product_records")), once=once)


def alerts_from_products(products: DataFrame, below: int = LOW_STOCK_BELOW) -> DataFrame:
    """Flagged risk products for every decoded update with stock < below."""
    return to_risk_product(filter_low_stock(products, below)).select(*ALERT_COLUMNS)


def low_stock_alerts(spark: SparkSession, root: str, below: int = LOW_STOCK_BELOW) -> DataFrame:
    """Alerts over the whole product log under ``root``.

    Replayed copies are dropped after the filter, so only alerts are
    shuffled for it.
    """
    return alerts_from_records(product_records(spark, root, once=False), below)


def alerts_from_records(records: DataFrame, below: int = LOW_STOCK_BELOW) -> DataFrame:
    """Alerts of keyed product records, each position once."""
    return distinct_positions(alerts_from_products(decode_products(records), below))


def risk_payload(df: DataFrame) -> DataFrame:
    """Add value_text: the risk-product JSON with all four fields."""
    return df.withColumn("value_text", encode_payload([
        ("id", F.col("id")), ("name", F.col("name")),
        ("stock", F.col("stock")), ("trendProduct", F.col("trendProduct"))]))


def encode_risk_products(spark: SparkSession, root: str) -> DataFrame:
    """Alerts as sink payloads: partition, offset, key, value_text."""
    return risk_payload(low_stock_alerts(spark, root)).select(
        "partition", "offset", "key", "value_text")


def alert_output_rows(decoded: DataFrame, below: int = LOW_STOCK_BELOW) -> DataFrame:
    """Sink and quarantine rows from decoded records, tagged by ``output``.

    Sink rows are product-risk records in wire layout with their source
    position; quarantine rows carry the payload text and the reason.
    """
    status = F.col("d.status")
    is_alert = (status == "value") & (F.col("d.stock") < below)
    return decoded.where(is_alert | (status == "reject")).select(
        F.when(is_alert, "sink").otherwise("quarantine").alias("output"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("key").cast("binary").alias("key"),
        F.when(is_alert, sink_partition(F.col("key"), SINK_PARTITIONS)).alias("sink_partition"),
        F.when(is_alert, encode_payload([
            ("id", F.col("d.id")), ("name", F.col("d.name")),
            ("stock", F.col("d.stock")), ("trendProduct", F.lit(True))]))
        .otherwise(F.col("value_text")).cast("binary").alias("value"),
        F.lit(RISK_TOPIC).alias("topic"),
        F.timestamp_millis(F.col("ts_ms")).alias("timestamp"),
        F.col("d.reason").alias("reason"),
    )


def write_alerts(decoded: DataFrame, out: str, below: int = LOW_STOCK_BELOW) -> None:
    """Writes ``out/output=sink/sink_partition=<n>`` and ``out/output=quarantine``, each log position once."""
    rows = alert_output_rows(decoded, below).dropDuplicates(["source_partition", "source_offset"])
    write_by_output(in_key_order(rows), out, "output", "sink_partition")


def run_low_stock_alerts(spark: SparkSession, root: str, out: str,
                         below: int = LOW_STOCK_BELOW) -> None:
    """Batch job: sink records and the quarantine in one pass over the log.

    The sink holds product-risk records in wire layout, placed by key, with
    their source position; the quarantine holds the rejected payloads.
    """
    write_alerts(with_decoded(product_records(spark, root, once=False), PRODUCT_FIELDS), out, below)


def alerts_from_sink(sink_rows: DataFrame) -> DataFrame:
    """Alert rows back from written sink records (for checks and readers)."""
    schema = "id string, name string, stock int, trendProduct boolean"
    v = F.from_json(F.col("value").cast("string"), schema)
    return sink_rows.select(
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
        F.col("key").cast("string").alias("key"), F.unix_millis("timestamp").alias("ts_ms"),
        *[v.getField(n).alias(n) for n in ("id", "name", "stock", "trendProduct")])


def sink_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Alerts written to a product-risk sink folder and read back.

    Runs the batch job into a fresh folder under the checkpoint root and
    decodes the written records, which must give the alerts again: keys,
    timestamps, positions and payload fields all survive the sink.
    """
    out = new_work_dir(spark, "alerts-sink")
    run_low_stock_alerts(spark, root, out)
    return alerts_from_sink(spark.read.parquet(out).where(F.col("output") == "sink"))
