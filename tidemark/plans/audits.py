"""Checks and audits of the product jobs: what was missed, lost, repeated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.jsoncodec import decode_any_case
from tidemark.functions.partitioner import sink_partition
from tidemark.operators.ordered import running_in_group
from tidemark.operators.records import PRODUCT_FIELDS, accepted, decode_products, rejected, with_decoded
from tidemark.operators.tables import episodes, low_stock_changes
from tidemark.plans.alerts import alerts_from_products, product_records, risk_payload
from tidemark.plans.lowstock import (
    SINK_ORDER,
    decode_risk_products_query,
    low_stock_table_of,
    low_stock_table_unbounded,
    products,
    risk_sink_records,
)
from tidemark.schemas import LOW_STOCK_BELOW, RISK_TOPIC
from tidemark.session import new_work_dir, stage
from tidemark.sources.logs import distinct_positions, keyed_records, read_log, table_path
from tidemark.sources.sinks import SINK_PARTITIONS, to_wire, write_by_output, write_keyed_folder

CHANGE = ["key", "ts_ms", "deleted", "id", "name", "stock", "trendProduct"]
AUDIT_COLUMNS = ["tap", "partition", "offset", "key", "ts_ms", "id", "name", "stock", "deleted"]


def missed_alerts(spark: SparkSession, root: str, out: str | None = None, below: int = LOW_STOCK_BELOW) -> DataFrame:
    """Alerts never sent because the strict decoder rejected the payload, read again by looser rules.

    They are written to the product-risk sink under ``out`` or a new folder,
    placed by key.  ``current`` tells whether the product has no newer
    accepted record, so the alert still holds.
    """
    decoded = stage(with_decoded(product_records(spark, root, once=False), PRODUCT_FIELDS))
    lost = decode_any_case(distinct_positions(rejected(decoded)), "value_text", PRODUCT_FIELDS)
    lost = stage(lost.where(F.col("stock") < below).withColumn("trendProduct", F.lit(True)))
    newest = (decoded.where((F.col("d.status") != "reject") & F.col("key").isNotNull())
              .groupBy("partition", "key").agg(F.max("offset").alias("newest")))
    found = lost.join(newest, ["partition", "key"], "left").select(
        "partition", "offset", "key", "ts_ms", "id", "name", "stock", "trendProduct",
        F.when(F.col("key").isNotNull(), F.coalesce(F.col("newest") < F.col("offset"), F.lit(True))).alias("current"))
    sink = to_wire(risk_payload(lost).withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"}),
                   RISK_TOPIC, partitions=SINK_PARTITIONS)
    write_keyed_folder(sink, out or new_work_dir(spark, "missed-alerts"), ["source_partition", "source_offset"])
    return found


def compared_changes(expected: DataFrame, logged: DataFrame) -> DataFrame:
    """Each distinct change of either side with its counts: ``expected``, ``logged``, ``lost``, ``extra``."""
    sides = expected.select(*CHANGE, F.lit(1).alias("e"), F.lit(0).alias("l")).union(
        logged.select(*CHANGE, F.lit(0), F.lit(1)))
    return sides.groupBy(*CHANGE).agg(F.sum("e").alias("expected"), F.sum("l").alias("logged")).select(
        "*", F.greatest(F.col("expected") - F.col("logged"), F.lit(0)).alias("lost"),
        F.greatest(F.col("logged") - F.col("expected"), F.lit(0)).alias("extra"))


def risk_log_reconcile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per key, how the earlier deployment's product-risk log differs from its recomputed low-stock table.

    Changes are paired by value, each with one of the other side at most.
    Every change left over is written as a row of its own, to
    ``output=lost`` or ``output=extra`` under ``out`` or a new folder.
    """
    past = decode_products(keyed_records(read_log(spark, table_path(root, "past_product_records"))))
    logged = decode_risk_products_query(spark, root).where(F.col("key").isNotNull())
    changes = stage(compared_changes(low_stock_table_of(stage(past)), logged))
    left = changes.where("lost + extra > 0").withColumn("output", F.when(F.col("lost") > 0, "lost").otherwise("extra"))
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("lost") + F.col("extra")))
    write_by_output(left.select("output", *CHANGE, times.alias("copy")), out or new_work_dir(spark, "reconciled"))
    return changes.groupBy("key").agg(*(F.sum(name).alias(name) for name in ("expected", "logged", "lost", "extra")))


def order_in_folder(records: DataFrame, partitions: int = SINK_PARTITIONS) -> DataFrame:
    """Judges sink records by their place in the files: per source partition and key, those misplaced or out of order.

    A reader meets a partition's files by name and their rows in order.
    """
    placed = records.select(
        F.col("source_partition"), F.col("key").cast("string").alias("key"), F.col("partition").alias("found_in"),
        "emit_offset", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    # One row for each file.
    files = placed.select("found_in", "file").distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy("found_in").orderBy("file")))
    width = 1 << 40
    place = placed.join(files, ["found_in", "file"]).withColumn("place", F.col("number") * width + F.col("row"))
    seen = running_in_group(place, ["source_partition", "key", "found_in"], "place", "emit_offset", "highest",
                            inclusive=False, block_size=width)
    belongs = sink_partition(F.col("key"), partitions)
    return seen.groupBy("source_partition", "key").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("found_in") != belongs).alias("misplaced"),
        F.count_if(F.col("highest") > F.col("emit_offset")).alias("out_of_order")).select(
        F.col("source_partition").alias("partition"), "key", belongs.alias("sink_partition"),
        "records", "misplaced", "out_of_order")


def sink_order_check(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Order and placement of each key's records in the product-risk sink ``folder``.

    Without a folder, the low-stock table's records are first written to a new one.
    """
    if folder is None:
        folder = new_work_dir(spark, "risk-sink")
        write_keyed_folder(risk_sink_records(low_stock_table_unbounded(spark, root)), folder, SINK_ORDER)
    return order_in_folder(spark.read.parquet(folder))


def alert_rate_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per product and day, ranked by how often the product became low that day.

    Ranks come from the counts of equal (entries, alerts) pairs, so a day's
    products never meet in one task.
    """
    decoded = stage(products(spark, root).where(F.col("key").isNotNull()))
    day = lambda ts_ms: F.to_date(F.timestamp_millis(F.col(ts_ms)))
    alerts = alerts_from_products(decoded).select("key", day("ts_ms").alias("day"), F.lit(1).alias("alert"), F.lit(0).alias("entry"))
    entries = episodes(low_stock_changes(decoded)).select("key", day("start_ts_ms"), F.lit(0), F.lit(1))
    rates = stage(alerts.union(entries).groupBy("key", "day").agg(F.sum("alert").alias("alerts"), F.sum("entry").alias("entries")))
    ahead = Window.partitionBy("day").orderBy(F.desc("entries"), F.desc("alerts"))
    places = rates.groupBy("day", "entries", "alerts").count().select(
        "day", "entries", "alerts", (F.sum("count").over(ahead) - F.col("count") + 1).cast("int").alias("rank"))
    return rates.join(places, ["day", "entries", "alerts"]).select("key", "day", "alerts", "entries", "rank")


def product_tap_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit trail of the two product jobs, written to ``tap=<name>`` under ``out`` or a new folder.

    ``alerts`` holds every decoded product before the alert filter, and
    ``table`` every change that leaves the low-stock table.  A repeated run
    over the same log replaces its folders, so nothing is counted twice.
    """
    out = out or new_work_dir(spark, "product-audit")
    decoded = stage(accepted(with_decoded(product_records(spark, root), PRODUCT_FIELDS), PRODUCT_FIELDS))
    taps = decoded.withColumn("tap", F.lit("alerts")).select(*AUDIT_COLUMNS).union(
        low_stock_table_of(decoded).withColumn("tap", F.lit("table")).select(*AUDIT_COLUMNS))
    write_by_output(taps, out, "tap")
    return spark.read.schema(taps.schema).parquet(out).where(F.col("tap").isNotNull()).select(*AUDIT_COLUMNS)
