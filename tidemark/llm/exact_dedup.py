"""Exact duplicates of normalised texts, with frequent texts handled apart.

Texts are compared by the SHA-256 digest of their normalised form.  A text
that fills a large part of the table would send all its rows to one task.
So a Misra-Gries pass first finds every digest that may hold more than one
row in ``1 / FREQUENT_SHARE``; their true counts and staying rows are then
worked out by partial aggregation and broadcast, and their copies are
settled where they were read.  All other digests are grouped by an ordinary
shuffle, in which no group is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import WHITE_SPACE_RUN, documents, new_name
from tidemark.session import stage, store

# A text counts as frequent from this share of all rows.  At most 1 / share
# texts can reach it, which bounds what is broadcast.
FREQUENT_SHARE = 1 / 1000


def normalised(text: str | Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column, F.lit("")), WHITE_SPACE_RUN, " ")


def frequent_digests(rows: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Every ``digest`` that more than ``share`` of the rows hold, and maybe some others.

    Digests are counted as text, since binary values count as equal only when
    they are the same object.
    """
    return (rows.select(F.hex("digest").alias("digest")).freqItems(["digest"], share)
            .select(F.explode(F.transform("digest_freqItems", F.unhex)).alias("digest")))


def exact_duplicates(rows: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Group facts for rows of ``id``, ``position`` and ``digest``.

    Adds ``keep_id``, ``keep_position`` and ``group_size``.  The row with the
    smallest id stays, null ids last; of several with that id, the one with
    the smallest position.  ``rows`` is read several times, so it should be
    a stored table.  No rows give no rows.
    """
    first = F.min(F.struct(F.col("id").isNull(), "id", "position"))
    size = F.count(F.lit(1))
    winners = (rows.join(F.broadcast(frequent_digests(rows, share)), "digest", "left_semi").groupBy("digest")
               .agg(first.alias("first"), size.alias("group_size")))
    marked = rows.join(F.broadcast(stage(winners)), "digest", "left")
    group = Window.partitionBy("digest")
    rest = (marked.filter("group_size is null")
            .withColumn("first", first.over(group)).withColumn("group_size", size.over(group)))
    return marked.filter("group_size is not null").unionByName(rest).select(
        "id", "position", "digest", F.col("first.id").alias("keep_id"),
        F.col("first.position").alias("keep_position"), "group_size")


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(normalised(F.col(f"`{text}`")), 256))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: the row that stays in its place and the group's size."""
    found = exact_duplicates(stage(documents(spark, root).select(
        F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("position"),
        _digest("text").alias("digest"))))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        (F.col("position") == F.col("keep_position")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def keep_first_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose normalised text a smaller id has; columns unchanged.

    The rows are numbered once and stored with their numbers, which then name
    the rows to remove.
    """
    position, digest = new_name(docs, "position"), new_name(docs, "digest")
    placed = store(docs.withColumn(position, F.monotonically_increasing_id())
                   .withColumn(digest, _digest(text)), "numbered")
    rows = placed.select(F.col(f"`{id_column}`").alias("id"), F.col(position).alias("position"),
                         F.col(digest).alias("digest"))
    copies = (exact_duplicates(rows)
              .filter(F.col("position") != F.col("keep_position"))
              .select(F.col("position").alias(position)))
    return placed.join(copies, position, "left_anti").select(*(f"`{c}`" for c in docs.columns))
