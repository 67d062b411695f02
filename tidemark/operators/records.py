"""Per-record operators: decode, filter, map values, mask and re-key.

All of them are column expressions on keyed records, so a chain of them is a
single narrow stage with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.jsoncodec import decode_frame
from tidemark.schemas import (
    CARD_MASK,
    LOW_STOCK_BELOW,
    PRODUCT_FIELDS,
    RISK_FIELDS,
    USER_EVENT_FIELDS,
)

POSITION = ["partition", "offset", "key", "ts_ms"]


def with_decoded(records: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Add the struct column ``d`` = the decoded value_text."""
    return decode_frame(records, "value_text", fields, "d")


def accepted(decoded: DataFrame, fields: Sequence[tuple[str, str]],
             delete_col: str = "deleted") -> DataFrame:
    """Accepted records (values and deletes) with typed fields."""
    return (decoded.where(F.col("d.status") != "reject")
            .select(*POSITION,
                    *[F.col(f"d.{n}").alias(n) for n, _ in fields],
                    (F.col("d.status") == "delete").alias(delete_col)))


def rejected(decoded: DataFrame) -> DataFrame:
    """Records the strict decoder rejects, with payload text and reason."""
    return (decoded.where(F.col("d.status") == "reject")
            .select(*POSITION, "value_text", F.col("d.reason").alias("reason")))


def decode_products(records: DataFrame) -> DataFrame:
    """partition, offset, key, ts_ms, id, name, stock, deleted."""
    return accepted(with_decoded(records, PRODUCT_FIELDS), PRODUCT_FIELDS)


def decode_risk_products(records: DataFrame) -> DataFrame:
    """partition, offset, key, ts_ms, id, name, stock, trendProduct, deleted."""
    return accepted(with_decoded(records, RISK_FIELDS), RISK_FIELDS)


def decode_user_events(records: DataFrame) -> DataFrame:
    """partition, offset, key, ts_ms, userId, eventType, cardId, is_null."""
    return accepted(with_decoded(records, USER_EVENT_FIELDS), USER_EVENT_FIELDS,
                    delete_col="is_null")


def filter_low_stock(products: DataFrame, below: int | Column = LOW_STOCK_BELOW) -> DataFrame:
    """Non-delete product rows with stock below the threshold (null-safe)."""
    return products.where(~F.col("deleted") & (F.col("stock") < below))


def filter_event_type(events: DataFrame, event_type: str = "purchase") -> DataFrame:
    """Events whose type equals ``event_type`` exactly (case and spaces count)."""
    return events.where(~F.col("is_null") & (F.col("eventType") == F.lit(event_type)))


def to_risk_product(products: DataFrame) -> DataFrame:
    """Copy id, name and stock and set the trend flag; key unchanged."""
    return products.withColumn("trendProduct", F.lit(True))


def mask_card(events: DataFrame, mask: str = CARD_MASK) -> DataFrame:
    """Replace every card number, null included, with a fixed mask."""
    return events.withColumn("cardId", F.lit(mask))


def rekey(df: DataFrame, new_key: Column, keep_old_as: str | None = None) -> DataFrame:
    """Set the record key; no shuffle (position columns keep the source)."""
    if keep_old_as:
        df = df.withColumn(keep_old_as, F.col("key"))
    return df.withColumn("key", new_key)
