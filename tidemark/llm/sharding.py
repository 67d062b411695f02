"""Assignment of records to weighted shards by rendezvous hashing.

Every shard draws a number from the record's key and its own name, scaled by
its weight, and the highest draw wins.  The key and the list of shards alone
decide, so a new shard takes records only into itself, and no others move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import documents, new_name
from tidemark.session import stage

SHARDS = 40
ROW_OVERHEAD = 16


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins ``key``; shard n has the n-th weight (above zero).

    A shard's draw is ``-ln(u) / weight`` with ``u`` uniform in (0, 1) from
    the hash of key and shard number, and the lowest draw wins, so each shard
    gets records in proportion to its weight.  All null keys share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("at least one shard is needed, and every weight must be above zero")
    column = F.col(key) if isinstance(key, str) else key

    def draw(shard: int, weight: float) -> Column:
        # The top 53 bits give an exact double strictly between 0 and 1.
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), column, F.lit(shard)), 11)
        return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / weight).alias("draw"),
                        F.lit(shard).alias("shard"))

    draws = [draw(shard, float(weight)) for shard, weight in enumerate(weights)]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within(rows: DataFrame, group: str, to: str = "slot") -> DataFrame:
    """``rows`` with a gapless number from 0 within each value of ``group``.

    Rows are numbered per group and input partition, and each part starts
    where the earlier parts of its group end, so no group meets in one task.
    ``rows`` is stored first, which fixes the order.  An existing column
    named ``to`` is replaced.
    """
    part, row, within, start, of_group, of_part = (
        new_name(rows, name) for name in ("part", "row", "within", "start", "of_group", "of_part"))
    parts = stage(rows.withColumn(part, F.spark_partition_id()).withColumn(row, F.monotonically_increasing_id()))
    sizes = parts.groupBy(F.col(group).alias(of_group), F.col(part).alias(of_part)).agg(F.count(F.lit(1)).alias("size"))
    earlier = F.sum("size").over(Window.partitionBy(of_group).orderBy(of_part)) - F.col("size")
    starts = sizes.select(of_group, of_part, earlier.alias(start))
    numbered = parts.withColumn(within, F.row_number().over(Window.partitionBy(group, part).orderBy(row)) - 1)
    return (numbered.join(starts, F.col(group).eqNullSafe(F.col(of_group)) & (F.col(part) == F.col(of_part)))
            .select(*(f"`{c}`" for c in rows.columns if c.lower() != to.lower()),
                    (F.col(start) + F.col(within)).alias(to)))


def shard_layout(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document, and its shard if one more were added."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents(spark, root).select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard("doc_id", [1.0] * SHARDS).alias("shard"),
        rendezvous_shard("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return number_within(rows, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")
