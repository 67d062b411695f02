"""The three applications' results as records of named topics.

Each application runs as a stream over its log.  Every micro-batch's results
become keyed records, placed by key as a keyed producer places them, and are
sent to the topic, or written to a folder where no broker is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.partitioner import sink_partition
from tidemark.operators.records import PRODUCT_FIELDS, USER_EVENT_FIELDS, with_decoded
from tidemark.plans.alerts import alert_output_rows
from tidemark.plans.fraud import fraud_output_rows
from tidemark.plans.lowstock import sink_value
from tidemark.plans.streams import low_stock_table_batches
from tidemark.schemas import RISK_TOPIC
from tidemark.session import new_work_dir
from tidemark.sources.logs import keyed_records, read_log_stream, table_path
from tidemark.sources.sinks import SINK_PARTITIONS, write_kafka
from tidemark.streaming.runner import new_positions, run_stream, write_batch_outputs

TOPIC_RECORD = ["job", "topic", "source_partition", "source_offset", "key", "value", "partition", "ts_ms"]


def topic_records(rows: DataFrame, job: str, partitions: int = SINK_PARTITIONS) -> DataFrame:
    """Sink rows as topic records with the partition of their key; null keys leave the choice to the topic."""
    key = F.col("key").cast("binary")
    return rows.select(
        F.lit(job).alias("job"), "topic", "source_partition", "source_offset", key.alias("key"), "value",
        F.when(key.isNotNull(), sink_partition(key, partitions)).alias("partition"),
        F.unix_millis("timestamp").alias("ts_ms"), "order")


def send(records: DataFrame, out: str, batch_id: int, broker: str | None = None) -> None:
    """One micro-batch's records to their topic, or to a folder of its own under ``out``.

    A topic gets each key from one task, in order.  In a folder a busy key may
    span several files, whose names keep the order; a repeated batch replaces
    its folder.
    """
    order = ["partition", "key", "source_partition", "order"]
    if broker:
        for row in records.select("topic").distinct().collect():     # one topic for each job
            write_kafka(records.where(F.col("topic") == row.topic).repartition("partition", "key")
                        .sortWithinPartitions(*order), broker, row.topic)
    else:
        write_batch_outputs(records.repartitionByRange(*order).sortWithinPartitions(*order)
                            .select(*TOPIC_RECORD, F.col("job").alias("output")), out, batch_id)


def alerts_to_topic(spark: SparkSession, source: DataFrame, work: str, broker: str | None = None) -> None:
    """Low-stock alerts of a product log, sent as each micro-batch arrives."""
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = alert_output_rows(new_positions(spark, batch, f"{work}/state", batch_id)).where("output = 'sink'")
        send(topic_records(rows.withColumn("order", F.col("source_offset")), "alerts"), f"{work}/out", batch_id, broker)
    run_stream(with_decoded(keyed_records(source, once=False), PRODUCT_FIELDS), f"{work}/checkpoint", process)


def fraud_feed_to_topic(spark: SparkSession, source: DataFrame, work: str, broker: str | None = None) -> None:
    """Masked purchases of a user-events log, keyed by user and sent as each micro-batch arrives."""
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = fraud_output_rows(new_positions(spark, batch, f"{work}/state", batch_id)).where("output = 'sink'")
        send(topic_records(rows.withColumn("order", F.col("source_offset")), "fraud"), f"{work}/out", batch_id, broker)
    run_stream(with_decoded(keyed_records(source, once=False), USER_EVENT_FIELDS), f"{work}/checkpoint", process)


def table_to_topic(spark: SparkSession, source: DataFrame, work: str, broker: str | None = None,
                   max_records: int | None = None) -> None:
    """Changes of the low-stock table, sent in the order in which they are released.

    A delete is sent as the text ``null``.
    """
    def write(table: DataFrame, _: DataFrame, batch_id: int) -> None:
        rows = table.select(
            F.lit(RISK_TOPIC).alias("topic"), F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"), "key", sink_value().cast("binary").alias("value"),
            F.timestamp_millis("ts_ms").alias("timestamp"), F.col("emit_offset").alias("order"))
        send(topic_records(rows, "table"), f"{work}/out", batch_id, broker)
    low_stock_table_batches(spark, source, work, write, max_records=max_records)


def topic_output(spark: SparkSession, root: str) -> DataFrame:
    """All three applications as streams over the logs under ``root``; returns every record they wrote."""
    work = new_work_dir(spark, "topics")
    products, users = (table_path(root, name) for name in ("product_records", "user_records"))
    alerts_to_topic(spark, read_log_stream(spark, products), f"{work}/alerts")
    fraud_feed_to_topic(spark, read_log_stream(spark, users), f"{work}/fraud")
    table_to_topic(spark, read_log_stream(spark, products), f"{work}/table")
    written = [spark.read.parquet(f"{work}/{job}/out").select(*TOPIC_RECORD) for job in ("alerts", "fraud", "table")]
    return written[0].union(written[1]).union(written[2]).where(F.col("job").isNotNull())
