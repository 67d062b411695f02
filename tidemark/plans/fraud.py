"""Fraud-monitoring feed: masked purchases re-keyed by user, plus an audit tap.

The feed keeps events whose type is exactly ``purchase``, replaces the card
number with a fixed mask and sets the key to the user id.  Every decoded
event also reaches the audit tap, with its card masked, whether or not it is
a purchase.  Both consumers are fed from one read of the log.  Nothing here
scores fraud; downstream consumers do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.jsoncodec import encode_payload
from tidemark.functions.partitioner import sink_partition
from tidemark.operators.records import (
    USER_EVENT_FIELDS,
    decode_user_events,
    filter_event_type,
    mask_card,
    rejected,
    rekey,
    with_decoded,
)
from tidemark.schemas import CARD_MASK, FRAUD_TOPIC
from tidemark.sources.logs import distinct_positions, keyed_records, read_log, table_path
from tidemark.sources.sinks import SINK_PARTITIONS, in_key_order, write_by_output

FEED_COLUMNS = ["partition", "offset", "ts_ms", "key", "userId", "eventType", "cardId"]
AUDIT_COLUMNS = ["partition", "offset", "key", "ts_ms", "userId", "eventType",
                 "card_masked", "is_null"]


def user_records(spark: SparkSession, root: str, once: bool = True) -> DataFrame:
    """The user-events log as keyed records (each position once unless ``once`` is false)."""
    return keyed_records(read_log(spark, table_path(root, "user_records")), once=once)


def user_events(spark: SparkSession, root: str, once: bool = True) -> DataFrame:
    """Decoded user events: partition, offset, key, ts_ms, userId, eventType, cardId, is_null."""
    return decode_user_events(user_records(spark, root, once))


def feed_from_events(events: DataFrame) -> DataFrame:
    """Purchases only, card masked, keyed by user id."""
    purchases = filter_event_type(events, "purchase")
    return rekey(mask_card(purchases), F.col("userId")).select(*FEED_COLUMNS)


def fraud_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed over the whole log; replayed copies are dropped after the
    purchase filter, so only purchases are shuffled for it."""
    return distinct_positions(feed_from_events(user_events(spark, root, once=False)))


def filter_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events of type exactly ``purchase``, card not yet masked."""
    return distinct_positions(filter_event_type(user_events(spark, root, once=False), "purchase").select(
        "partition", "offset", "key", "ts_ms", "userId", "eventType", "cardId"))


def mask_cards(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events (null events excluded) with every card number replaced by the mask."""
    events = user_events(spark, root).where(~F.col("is_null"))
    return mask_card(events).select(
        "partition", "offset", "key", "ts_ms", "userId", "eventType", "cardId")


def rekey_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events (null events excluded) keyed by user id; old_key keeps the record key."""
    events = user_events(spark, root).where(~F.col("is_null"))
    return rekey(events, F.col("userId"), keep_old_as="old_key").select(
        "partition", "offset", "key", "old_key", "ts_ms", "userId", "eventType", "cardId")


def masked_or_null(card: Column) -> Column:
    """The mask where a card is present, null where none is."""
    return F.when(card.isNotNull(), F.lit(CARD_MASK))


def audit_from_events(events: DataFrame) -> DataFrame:
    """One audit entry per decoded event; card numbers never leave masked."""
    return events.withColumn("card_masked", masked_or_null(F.col("cardId"))).select(*AUDIT_COLUMNS)


def tap_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit tap: one entry per decoded event, card numbers masked."""
    return audit_from_events(user_events(spark, root))


def branches(events: DataFrame) -> DataFrame:
    """Both consumers of one read: rows tagged ``audit`` and ``feed``.

    Each decoded event yields an audit row, and a purchase also a feed row;
    the generator keeps it one scan and one decode.
    """
    is_feed = ~F.col("is_null") & (F.col("eventType") == "purchase")
    tagged = events.withColumn(
        "branch", F.explode(F.array_compact(F.array(
            F.lit("audit"), F.when(is_feed, F.lit("feed"))))))
    audit = F.col("branch") == "audit"
    return tagged.select(
        "branch", "partition", "offset",
        F.when(audit, F.col("key")).otherwise(F.col("userId")).alias("key"),
        "ts_ms", "userId", "eventType",
        F.when(audit, masked_or_null(F.col("cardId"))).otherwise(F.lit(CARD_MASK)).alias("cardId"),
        "is_null",
    )


def fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Both consumers of one read, told apart by branch (audit or feed)."""
    return branches(user_events(spark, root)).select(
        "branch", "partition", "offset", "key", "userId", "eventType", "cardId")


def user_payload(df: DataFrame) -> DataFrame:
    """Add value_text: the user-event JSON with all three fields."""
    return df.withColumn("value_text", encode_payload([
        ("userId", F.col("userId")), ("eventType", F.col("eventType")),
        ("cardId", F.col("cardId"))]))


def encode_user_events(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows as fraud-monitoring payloads: partition, offset, key, value_text."""
    return user_payload(fraud_feed(spark, root)).select("partition", "offset", "key", "value_text")


def keyed_sink_partitions(spark: SparkSession, root: str,
                          partitions: int = SINK_PARTITIONS) -> DataFrame:
    """Sink partition of every feed record, as a keyed producer assigns it."""
    return fraud_feed(spark, root).select(
        "partition", "offset", "key",
        sink_partition(F.col("key"), partitions).alias("sink_partition"))


def sink_partition_load(spark: SparkSession, root: str,
                        partitions: int = SINK_PARTITIONS) -> DataFrame:
    """Records, distinct keys and the hottest key per sink partition.

    Counts are pre-aggregated per key (partial aggregation absorbs a hot
    user) before the per-partition summary; the hottest key is a ``min_by``
    over (-count, key), so no group is ever sorted or collected.
    """
    assigned = keyed_sink_partitions(spark, root, partitions)
    per_key = (assigned.groupBy("sink_partition", "key").count()
               .withColumn("sink_partition",
                           F.when(F.col("key").isNotNull(), F.col("sink_partition"))))
    summary = per_key.groupBy("sink_partition").agg(
        F.sum("count").alias("records"),
        F.count("key").alias("keys"),
        F.min_by("key", F.struct((-F.col("count")).alias("c"), F.col("key").alias("k"))).alias("top_key"),
        F.max("count").alias("top_count"),
    )
    return summary.select(
        F.col("sink_partition").cast("int").alias("sink_partition"),
        "records", "keys", "top_key",
        F.when(F.col("sink_partition").isNotNull(),
               F.col("top_count") / F.col("records")).alias("top_share"))


def user_event_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected user-event payloads: size and reason, never the text itself."""
    bad = distinct_positions(rejected(with_decoded(user_records(spark, root, once=False),
                                                    USER_EVENT_FIELDS)))
    return bad.select(
        "partition", "offset", "key", "ts_ms",
        F.coalesce(F.char_length("value_text"), F.lit(0)).cast("int").alias("value_chars"),
        F.substring_index("reason", ":", 1).alias("reason"))


def fraud_output_rows(decoded: DataFrame, partitions: int = SINK_PARTITIONS) -> DataFrame:
    """Feed sink, audit and quarantine rows from decoded events, by ``output``.

    No row holds a card number: the sink writes the mask, the audit only
    says whether a card was present, the quarantine keeps only the size.
    """
    status = F.col("d.status")
    ok = status != "reject"
    is_feed = (status == "value") & (F.col("d.eventType") == "purchase")
    tagged = decoded.withColumn("output", F.explode(F.array_compact(F.array(
        F.when(ok, F.lit("audit")), F.when(is_feed, F.lit("sink")),
        F.when(~ok, F.lit("quarantine"))))))
    out_col = F.col("output")
    key = F.when(out_col == "sink", F.col("d.userId")).otherwise(F.col("key"))
    return tagged.select(
        "output",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        key.alias("key"),
        F.when(out_col == "sink", sink_partition(key, partitions)).alias("sink_partition"),
        F.when(out_col == "sink", encode_payload([
            ("userId", F.col("d.userId")), ("eventType", F.col("d.eventType")),
            ("cardId", F.lit(CARD_MASK))])).cast("binary").alias("value"),
        F.timestamp_millis("ts_ms").alias("timestamp"),
        F.lit(FRAUD_TOPIC).alias("topic"),
        F.when(out_col != "quarantine", F.col("d.userId")).alias("userId"),
        F.when(out_col != "quarantine", F.col("d.eventType")).alias("eventType"),
        F.when(out_col == "audit", masked_or_null(F.col("d.cardId")))
        .when(out_col == "sink", F.lit(CARD_MASK)).alias("card_masked"),
        F.when(out_col == "audit", status == "delete").alias("is_null"),
        F.when(out_col == "quarantine", F.char_length("value_text")).alias("value_chars"),
        F.when(out_col == "quarantine", F.substring_index("d.reason", ":", 1)).alias("reason"),
    )


def write_feed(decoded: DataFrame, out: str, partitions: int = SINK_PARTITIONS) -> None:
    """Writes the feed, placed by user, with the audit tap and the quarantine beside it."""
    write_by_output(in_key_order(fraud_output_rows(decoded, partitions)), out, "output", "sink_partition")


def run_fraud_feed(spark: SparkSession, root: str, out: str,
                   partitions: int = SINK_PARTITIONS) -> None:
    """Batch job: feed sink, audit tap and quarantine from one read.

    Writes ``out/output=sink/sink_partition=<n>`` (fraud-monitoring records
    keyed by user, placed by key hash, in source order within each file),
    ``out/output=audit`` and ``out/output=quarantine``.
    """
    decoded = with_decoded(user_records(spark, root), USER_EVENT_FIELDS)
    write_feed(decoded, out, partitions)


def feed_from_sink(sink_rows: DataFrame) -> DataFrame:
    """Feed rows back from written sink records."""
    return sink_rows.select(
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
        F.unix_millis("timestamp").alias("ts_ms"), "key", "userId", "eventType",
        F.col("card_masked").alias("cardId"))
