"""The materialized product table (the application's named product store).

The store is a versioned table of the latest product per (partition, key).
Each batch of the product log is merged into the previous version: upserts
replace, deletes remove, and the newest offset wins.  Deletes stay in the
store with their offset, so an older upsert that arrives later cannot bring
a key back: any split of the log, order of batches or replay gives the same
table.  ``read_store`` gives the products without the deleted keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.lowstock import products
from tidemark.session import new_work_dir, stage
from tidemark.streaming import versions

STORE_SCHEMA = ("partition int, key string, id string, name string, stock int, "
                "offset long, ts_ms long, deleted boolean")


def merge_batch(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """The store after applying a batch of decoded products to it.

    Both have partition, offset, key, ts_ms, id, name, stock, deleted.
    """
    columns = previous.columns
    rows = previous.unionByName(batch.where(F.col("key").isNotNull()).select(*columns))
    newest = rows.groupBy("partition", "key").agg(F.max_by(F.struct(*columns), "offset").alias("r"))
    return newest.select("r.*")


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The current products of a store, one row per partition and key."""
    return versions.read_latest(spark, store_path, STORE_SCHEMA).where(~F.col("deleted")).drop("deleted")


def apply_batch(spark: SparkSession, store_path: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch into the store as version ``batch_id``."""
    base = versions.latest_before(spark, store_path, batch_id)
    previous = versions.read_version(spark, store_path, base, STORE_SCHEMA)
    versions.write_version(merge_batch(previous, batch), store_path, batch_id)


def offset_batches(decoded: DataFrame, batches: int) -> DataFrame:
    """Number each record with its batch: equal offset ranges per partition."""
    bounds = decoded.groupBy("partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    # One row per partition: bounded by the partition count.
    return decoded.join(F.broadcast(bounds), "partition").withColumn(
        "batch", F.floor((F.col("offset") - F.col("lo")) * F.lit(batches)
                         / (F.col("hi") - F.col("lo") + 1)).cast("int")).drop("lo", "hi")


def materialize(spark: SparkSession, root: str, store_path: str, batches: int = 4) -> DataFrame:
    """Build the store by merging the product log in ``batches`` steps."""
    # Decoded once; every step reads the stored rows.
    numbered = offset_batches(stage(products(spark, root)), batches)
    for b in range(batches):
        apply_batch(spark, store_path, numbered.where(F.col("batch") == b).drop("batch"), b)
    return read_store(spark, store_path)


def product_store_materialize(spark: SparkSession, root: str) -> DataFrame:
    """The product store built by merging the log batch by batch."""
    return materialize(spark, root, new_work_dir(spark, "product-store"))
