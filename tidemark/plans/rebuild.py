"""The product log written anew: with each key in one partition, or as a history of versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.partitioner import sink_partition
from tidemark.operators.ordered import DEFAULT_BLOCK, number_in_order, previous_in_group, running_in_group
from tidemark.plans.lowstock import products
from tidemark.session import new_work_dir, stage
from tidemark.sources.logs import distinct_positions, read_log, table_path

NEW_PARTITIONS = 8
PRODUCT = ("id", "name", "stock")


def repartitioned(wire: DataFrame, partitions: int = NEW_PARTITIONS, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Log records with ``new_partition`` and ``new_offset``, every key in one partition.

    Keys are placed as a keyed producer places them; records without a key
    follow their old partition.  The old partitions are merged by their
    running clocks, the largest time so far, so each keeps its order even
    where times run backwards.
    """
    records = distinct_positions(wire.select("partition", "offset", "key", "value", "timestamp", "headers"))
    placed = records.withColumn("new_partition", F.when(F.col("key").isNull(), F.pmod("partition", F.lit(partitions)))
                                .otherwise(sink_partition(F.col("key"), partitions)).cast("int"))
    timed = running_in_group(placed, ["partition"], "offset", "timestamp", "clock", block_size=block_size)
    return number_in_order(timed, "new_partition", ["clock", "partition", "offset"], "new_offset").drop("clock")


def write_log(records: DataFrame, path: str) -> None:
    """The new log as a folder for each partition, whose files hold contiguous offsets in order."""
    order = ["new_partition", "new_offset"]
    (records.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("new_partition").parquet(path))


def repartition_product_topic(spark: SparkSession, root: str, out: str | None = None,
                              partitions: int = NEW_PARTITIONS) -> DataFrame:
    """Writes the product log with each key in one partition, to ``out`` or a new folder, and returns it."""
    out = out or new_work_dir(spark, "product-log")
    records = repartitioned(read_log(spark, table_path(root, "product_records")), partitions)
    write_log(records, out)
    return spark.read.schema(records.schema).parquet(out).select(
        "partition", "offset", "new_partition", "new_offset", "key", "value", "timestamp", "headers")


def versions(decoded: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Every version of each product: a run of records with equal values, up to a different one or a delete.

    A record that opens or ends a version gets the next number, and ends the
    version numbered before it.  So one grouping, combined before the
    shuffle, gives start and end, however many versions a key has.
    """
    keyed = decoded.where(F.col("key").isNotNull())
    before = previous_in_group(keyed, ["partition", "key"], "offset", [*PRODUCT, "deleted"], block_size=block_size)
    same = ~F.col("deleted") & ~F.col("prev_deleted")
    for name in PRODUCT:
        same &= F.col(name).eqNullSafe(F.col(f"prev_{name}"))
    cuts = ~F.coalesce(same, F.lit(False))
    numbered = running_in_group(before.withColumn("cuts", cuts), ["partition", "key"], "offset",
                                F.col("cuts").cast("long"), "version", how="sum", block_size=block_size)
    ends = F.col("cuts") & ~F.col("prev_deleted")
    roles = F.array_compact(F.array(F.when(~F.col("deleted"), F.lit("holds")), F.when(ends, F.lit("ends"))))
    rows = numbered.withColumn("role", F.explode(roles))
    holds, ended = F.col("role") == "holds", F.col("role") == "ends"
    return (rows.groupBy("partition", "key", (F.col("version") - ended.cast("long")).alias("version")).agg(
        F.min(F.when(holds, F.struct("offset", "ts_ms", *PRODUCT))).alias("start"),
        F.max(F.when(ended, F.struct("offset", "ts_ms"))).alias("end"), F.count(F.when(holds, 1)).alias("updates"))
        .select("partition", "key", *(f"start.{name}" for name in PRODUCT),
                F.col("start.offset").alias("start_offset"), F.col("start.ts_ms").alias("start_ts_ms"),
                F.col("end.offset").alias("end_offset"), F.col("end.ts_ms").alias("end_ts_ms"), "updates"))


def product_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the history of all products, to ``out`` or a new folder, and returns it."""
    out = out or new_work_dir(spark, "product-history")
    history = versions(stage(products(spark, root)))
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)
