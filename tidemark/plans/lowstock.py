"""The low-stock table: a rate-limited changelog of low-stock products.

The product log is read as a table per (partition, key).  The low-stock
filter turns it into upserts and deletes, suppression holds each key's
change for a time limit of stream time and emits only its newest value,
and each upsert becomes a risk product.  The result goes to the sink as
JSON upserts and ``null`` deletes, in per-key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.jsoncodec import DELETE_TEXT, encode_payload
from tidemark.functions.partitioner import sink_partition
from tidemark.operators.ordered import DEFAULT_BLOCK
from tidemark.operators.records import (
    PRODUCT_FIELDS,
    decode_products,
    decode_risk_products,
    filter_low_stock,
    rejected,
    to_risk_product,
    with_decoded,
)
from tidemark.operators.suppress import DEFAULT_LIMIT_MS, suppress
from tidemark.operators.tables import (
    compact,
    episodes,
    latest_per_key,
    low_stock_changes,
    low_stock_snapshot,
    map_risk_values,
    table_latest,
)
from tidemark.plans.alerts import product_records
from tidemark.schemas import LOW_STOCK_BELOW, RISK_TOPIC
from tidemark.session import new_work_dir, stage
from tidemark.sources.logs import distinct_positions, keyed_records, read_log, table_path
from tidemark.sources.sinks import SINK_PARTITIONS, write_keyed_folder

# Order of one key's records in the product-risk sink.
SINK_ORDER = ["source_partition", "emit_offset"]
ONE_DAY_MS = 86_400_000
REFERENCE_MAX_RECORDS = 2
TABLE_COLUMNS = ["partition", "key", "emit_offset", "offset", "ts_ms", "id", "name",
                 "stock", "trendProduct", "deleted"]
SUPPRESSED_COLUMNS = ["partition", "key", "emit_offset", "offset", "ts_ms", "id", "name",
                      "stock", "deleted"]


def products(spark: SparkSession, root: str) -> DataFrame:
    """Decoded product records (values and deletes), each position once."""
    return decode_products(product_records(spark, root))


def table_latest_query(spark: SparkSession, root: str) -> DataFrame:
    """The product table: latest product per (partition, key), deletes removed."""
    return table_latest(products(spark, root))


def low_stock_snapshot_query(spark: SparkSession, root: str) -> DataFrame:
    """Current low-stock products: the latest value per key with stock below 10."""
    return low_stock_snapshot(products(spark, root)).select(
        "partition", "key", "id", "name", "stock", "offset", "ts_ms", "trendProduct")


def table_filter(spark: SparkSession, root: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Low-stock changelog: upserts while stock < 10, a delete on leaving."""
    decoded = stage(products(spark, root).where(F.col("key").isNotNull()))
    return low_stock_changes(decoded, LOW_STOCK_BELOW, block_size).select(
        "partition", "offset", "key", "ts_ms", "id", "name", "stock", "deleted")


def table_map_values(spark: SparkSession, root: str) -> DataFrame:
    """The low-stock changelog as risk products; deletes stay deletes."""
    return map_risk_values(table_filter(spark, root)).select(
        "partition", "offset", "key", "ts_ms", "id", "name", "stock", "trendProduct", "deleted")


def suppressed_changes(spark: SparkSession, root: str, limit_ms: int,
                       max_records: int | None) -> DataFrame:
    """The low-stock changelog after suppression, with an optional buffer limit."""
    return suppress(table_filter(spark, root), limit_ms=limit_ms,
                    max_records=max_records).select(*SUPPRESSED_COLUMNS)


def suppress_time_limit(spark: SparkSession, root: str,
                        limit_ms: int = DEFAULT_LIMIT_MS) -> DataFrame:
    """The low-stock changelog held per key for ``limit_ms`` of stream time."""
    return suppressed_changes(spark, root, limit_ms, None)


def suppress_bounded(spark: SparkSession, root: str, limit_ms: int = DEFAULT_LIMIT_MS,
                     max_records: int = REFERENCE_MAX_RECORDS) -> DataFrame:
    """Suppression with a buffer limit: fails when too many keys wait in a partition."""
    return suppressed_changes(spark, root, limit_ms, max_records)


def as_risk_table(suppressed: DataFrame) -> DataFrame:
    """Suppressed changes in the low-stock table's column layout."""
    return map_risk_values(suppressed).select(*TABLE_COLUMNS)


def low_stock_table(spark: SparkSession, root: str, limit_ms: int = DEFAULT_LIMIT_MS,
                    max_records: int | None = REFERENCE_MAX_RECORDS) -> DataFrame:
    """As the application runs it: one second, at most two keys waiting."""
    return as_risk_table(suppressed_changes(spark, root, limit_ms, max_records))


def low_stock_table_unbounded(spark: SparkSession, root: str) -> DataFrame:
    """The low-stock table at one second with no limit on waiting keys."""
    return low_stock_table(spark, root, DEFAULT_LIMIT_MS, None)


def low_stock_table_of(decoded: DataFrame, limit_ms: int = DEFAULT_LIMIT_MS) -> DataFrame:
    """The low-stock table of any decoded product log, with no limit on waiting keys."""
    return as_risk_table(suppress(low_stock_changes(decoded), limit_ms).select(*SUPPRESSED_COLUMNS))


def low_stock_daily_digest(spark: SparkSession, root: str) -> DataFrame:
    """The low-stock table coalesced over one day of stream time per key."""
    return low_stock_table(spark, root, ONE_DAY_MS, None)


def sink_value() -> Column:
    """Sink payload of a table change: JSON for an upsert, the text null for a delete."""
    return F.when(F.col("deleted"), F.lit(DELETE_TEXT)).otherwise(encode_payload([
        ("id", F.col("id")), ("name", F.col("name")), ("stock", F.col("stock")),
        ("trendProduct", F.col("trendProduct"))]))


def outgoing_records(table: DataFrame) -> DataFrame:
    """Changes as sink records: partition, key, emit_offset, ts_ms, value_text."""
    return table.select("partition", "key", "emit_offset", "ts_ms", sink_value().alias("value_text"))


def table_to_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each change of the low-stock table as an outgoing keyed record."""
    return outgoing_records(low_stock_table_unbounded(spark, root))


def low_stock_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Periods each key spent in the low-stock table."""
    return episodes(table_filter(spark, root))


def compact_product_topic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the newest record per key and partition of the product log, to ``out`` or a new folder.

    The folder holds contiguous runs of each partition in offset order.
    """
    out = out or new_work_dir(spark, "compacted-log")
    newest = compact(read_log(spark, table_path(root, "product_records")))
    order = ["partition", "offset"]
    newest.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(out)
    return spark.read.schema(newest.schema).parquet(out)


# Reference SQL (DuckDB dialect) of the compaction, over a view named
# product_records; tests compare the query with it.
COMPACT_PRODUCT_TOPIC_SQL = """
SELECT DISTINCT ON ("partition", key) "partition", "offset", key, value, "timestamp", headers
FROM product_records WHERE key IS NOT NULL
ORDER BY "partition", key, "offset" DESC"""


def risk_table_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current risk table rebuilt from the product-risk log."""
    risk = decode_risk_products(keyed_records(read_log(spark, table_path(root, "risk_records"))))
    return latest_per_key(risk, ["id", "name", "stock", "trendProduct"]).select(
        "partition", "key", "id", "name", "stock", "trendProduct", "offset", "ts_ms")


def decode_risk_products_query(spark: SparkSession, root: str) -> DataFrame:
    """Decoded product-risk records (values and deletes), each position once."""
    return decode_risk_products(keyed_records(read_log(spark, table_path(root, "risk_records"))))


def product_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected payloads; copies are dropped after the decode, when few rows remain."""
    return distinct_positions(rejected(with_decoded(product_records(spark, root, once=False),
                                                    PRODUCT_FIELDS)))


def risk_sink_records(table: DataFrame, partitions: int = SINK_PARTITIONS) -> DataFrame:
    """Changes as product-risk records in wire layout, each with its key's sink partition and its source."""
    return table.select(
        F.col("key").cast("binary").alias("key"), sink_value().cast("binary").alias("value"),
        F.lit(RISK_TOPIC).alias("topic"), F.timestamp_millis("ts_ms").alias("timestamp"),
        sink_partition(F.col("key"), partitions).alias("partition"),
        F.col("partition").alias("source_partition"), "emit_offset")


def run_low_stock_table(spark: SparkSession, root: str, out: str,
                        limit_ms: int = DEFAULT_LIMIT_MS,
                        max_records: int | None = REFERENCE_MAX_RECORDS) -> None:
    """Batch job: sink records in per-key order, quarantine and product store.

    Writes ``out/sink`` (product-risk records: JSON upserts, ``null``
    deletes, placed by key and in order of release), ``out/quarantine`` and
    ``out/product-store`` (the materialized product table).  With a buffer
    limit, an overflow fails the job before the sink is committed.
    """
    decoded = stage(with_decoded(product_records(spark, root), PRODUCT_FIELDS))
    accepted = decoded.where(F.col("d.status") != "reject").select(
        "partition", "offset", "key", "ts_ms",
        *[F.col(f"d.{n}").alias(n) for n, _ in PRODUCT_FIELDS],
        (F.col("d.status") == "delete").alias("deleted"))
    rejected(decoded).write.mode("overwrite").parquet(f"{out}/quarantine")
    table_latest(accepted).write.mode("overwrite").parquet(f"{out}/product-store")
    changes = low_stock_changes(accepted.where(F.col("key").isNotNull()))
    table = as_risk_table(suppress(changes, limit_ms, max_records).select(*SUPPRESSED_COLUMNS))
    write_keyed_folder(risk_sink_records(table), f"{out}/sink", SINK_ORDER)


def filter_low_stock_query(spark: SparkSession, root: str) -> DataFrame:
    """Decoded product updates with stock below 10."""
    decoded = decode_products(product_records(spark, root, once=False))
    return distinct_positions(filter_low_stock(decoded).select(
        "partition", "offset", "key", "ts_ms", "id", "name", "stock"))


def map_risk_product_query(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded product update as a risk product with the trend flag set."""
    return to_risk_product(products(spark, root).where(~F.col("deleted"))).select(
        "partition", "offset", "key", "ts_ms", "id", "name", "stock", "trendProduct")
