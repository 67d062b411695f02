"""Changelog tables over keyed logs.

A log read as a table keeps, per (partition, key), the value of the record
with the highest offset; a delete removes the key.  Offsets, not
timestamps, decide what is newest, and state follows the record key, never
a payload field.

* ``latest_per_key`` is one aggregation with ``max_by``, which combines
  partially before the shuffle, so a hot key costs no more than any other.
* ``low_stock_changes`` turns a log into the changelog of a filtered table:
  an upsert while the predicate holds and a delete when a key stops
  matching.  It needs each record's predecessor of the same key, taken with
  the blocked ordered scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import DEFAULT_BLOCK, previous_in_group, running_in_group
from tidemark.schemas import LOW_STOCK_BELOW

TABLE_COLUMNS = ["partition", "key", "id", "name", "stock", "offset", "ts_ms"]
CHANGE_COLUMNS = ["partition", "offset", "key", "ts_ms", "id", "name", "stock", "deleted"]


def latest_per_key(records: DataFrame, value_cols: list[str],
                   deleted_col: str = "deleted") -> DataFrame:
    """Latest accepted record per (partition, key) by offset, deletes dropped.

    Null keys are skipped, as a table source skips them.
    """
    row = F.struct("offset", "ts_ms", *value_cols, deleted_col)
    latest = (records.where(F.col("key").isNotNull())
              .groupBy("partition", "key")
              .agg(F.max_by(row, F.col("offset")).alias("r")))
    return (latest.where(~F.col(f"r.{deleted_col}"))
            .select("partition", "key", *[F.col(f"r.{c}").alias(c) for c in value_cols],
                    F.col("r.offset").alias("offset"), F.col("r.ts_ms").alias("ts_ms")))


def table_latest(products: DataFrame) -> DataFrame:
    """The product table: partition, key, id, name, stock, offset, ts_ms."""
    return latest_per_key(products, ["id", "name", "stock"]).select(*TABLE_COLUMNS)


def low_stock_snapshot(products: DataFrame, below: int = LOW_STOCK_BELOW) -> DataFrame:
    """Current low-stock products: the latest value per key, then the filter."""
    return (table_latest(products).where(F.col("stock") < below)
            .withColumn("trendProduct", F.lit(True)))


def filtered_changes(products: DataFrame, matches: Column,
                     block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Changelog of the sub-table of rows satisfying ``matches``.

    Per (partition, key) in offset order, a matching value emits an upsert
    (even if unchanged); a delete or a non-matching value emits a delete
    only when the key's previous accepted value matched.
    """
    keyed = (products.where(F.col("key").isNotNull())
             .withColumn("matches", F.coalesce(~F.col("deleted") & matches, F.lit(False))))
    with_prev = previous_in_group(keyed, ["partition", "key"], "offset", ["matches"],
                                  block_size=block_size)
    was = F.coalesce(F.col("prev_matches"), F.lit(False))
    emitted = with_prev.where(F.col("matches") | was)
    upsert = F.col("matches")
    return emitted.select(
        "partition", "offset", "key", "ts_ms",
        F.when(upsert, F.col("id")).alias("id"),
        F.when(upsert, F.col("name")).alias("name"),
        F.when(upsert, F.col("stock")).alias("stock"),
        (~upsert).alias("deleted"),
    )


def low_stock_changes(products: DataFrame, below: int = LOW_STOCK_BELOW,
                      block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Changelog of the low-stock table (stock < below)."""
    return filtered_changes(products, F.col("stock") < below, block_size)


def map_risk_values(changes: DataFrame) -> DataFrame:
    """Upserts become risk products (flag true); deletes stay deletes."""
    return changes.withColumn("trendProduct", F.when(~F.col("deleted"), F.lit(True)))


def episodes(changes: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Periods a key spent in the table: from an upsert after a delete (or
    the first change) to the next delete.

    The episode number of a change is the count of deletes before it, a
    blocked running sum; the rest is a partially aggregated group-by.
    """
    numbered = running_in_group(
        changes, ["partition", "key"], "offset",
        F.col("deleted").cast("long"), "episode", how="sum", inclusive=False,
        block_size=block_size)
    numbered = numbered.withColumn("episode", F.coalesce("episode", F.lit(0)))
    up = ~F.col("deleted")
    agg = numbered.groupBy("partition", "key", "episode").agg(
        F.min(F.when(up, F.struct("offset", "ts_ms"))).alias("start"),
        F.max(F.when(~up, F.struct("offset", "ts_ms"))).alias("end"),
        F.count(F.when(up, True)).alias("updates"),
        F.min(F.when(up, F.col("stock"))).alias("min_stock"),
    )
    return agg.where(F.col("start").isNotNull()).select(
        "partition", "key",
        F.col("start.offset").alias("start_offset"), F.col("start.ts_ms").alias("start_ts_ms"),
        F.col("end.offset").alias("end_offset"), F.col("end.ts_ms").alias("end_ts_ms"),
        "updates", "min_stock")


def compact(wire: DataFrame) -> DataFrame:
    """Log compaction: the newest record of each non-null key per partition.

    Tombstones, the text null and undecodable payloads are kept as they are.
    Replayed copies need no separate pass: they are equal rows, so the
    per-key ``max_by`` picks the same record either way.
    """
    row = F.struct("offset", "key", "value", "timestamp", "headers")
    latest = (wire.where(F.col("key").isNotNull())
              .groupBy("partition", "key").agg(F.max_by(row, F.col("offset")).alias("r")))
    return latest.select("partition", F.col("r.offset").alias("offset"),
                         F.col("r.key").alias("key"), F.col("r.value").alias("value"),
                         F.col("r.timestamp").alias("timestamp"),
                         F.col("r.headers").alias("headers"))
