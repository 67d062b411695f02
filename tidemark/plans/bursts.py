"""Bursts of purchases per user, the first thing a fraud monitor looks at.

A user's purchases belong to one burst while each follows the one before it
within a gap.  All partitions count together.  A user with very many
purchases is cut into stretches of time, so none fills one task, and only
counts leave the job: no output holds a card number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordered import DEFAULT_BLOCK, previous_in_group, running_in_group
from tidemark.operators.records import USER_EVENT_FIELDS, with_decoded
from tidemark.plans.fraud import user_records
from tidemark.session import stage
from tidemark.sources.logs import distinct_positions

GAP_MS = 600_000
# Stretch of time of one user that a task handles at once.
STRETCH_MS = 3_600_000


def without_retries(records: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Records without those that repeat the key and payload of the offset before them.

    A producer that retries writes the same record again, right behind the
    first.  ``records`` may be filtered by payload beforehand, as a retry
    passes the filters that the first record passes.
    """
    before = previous_in_group(records, ["partition"], "offset", ["key", "value_text"], block_size=block_size)
    retry = ((F.col("prev_offset") == F.col("offset") - 1) & (F.col("prev_key") == F.col("key"))
             & (F.col("prev_value_text") == F.col("value_text")))
    return before.where(~F.coalesce(retry, F.lit(False))).select(*records.columns)


def bursts(purchases: DataFrame, gap_ms: int = GAP_MS, stretch_ms: int = STRETCH_MS) -> DataFrame:
    """One row for each burst of rows ``userId``, ``ts_ms``, ``cardId``.

    A purchase more than ``gap_ms`` after the user's purchase before it opens
    a burst.  Purchases at equal times share one.
    """
    before = previous_in_group(purchases, ["userId"], "ts_ms", [], block_size=stretch_ms)
    opens = F.coalesce(F.col("ts_ms") - F.col("prev_ts_ms") > gap_ms, F.lit(True)).cast("long")
    numbered = running_in_group(before, ["userId"], "ts_ms", opens, "burst", how="sum", block_size=stretch_ms)
    return numbered.groupBy("userId", "burst").agg(
        F.min("ts_ms").alias("start_ts_ms"), F.max("ts_ms").alias("end_ts_ms"),
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct(F.translate("cardId", " -", "")).alias("cards")).drop("burst")


def purchase_bursts(spark: SparkSession, root: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Each user's bursts of purchases: start, end, and how many purchases and cards they hold."""
    decoded = with_decoded(user_records(spark, root, once=False), USER_EVENT_FIELDS)
    bought = (F.col("d.status") == "value") & (F.col("d.eventType") == "purchase") & F.col("d.userId").isNotNull()
    purchases = without_retries(distinct_positions(decoded.where(bought).select(
        "partition", "offset", "key", "value_text", "ts_ms", "d.userId", "d.cardId")))
    return bursts(stage(purchases.select("userId", "ts_ms", "cardId")), gap_ms)
