"""Rebuilds chats from an event log and renders them for training, in Spark SQL functions only.

The log holds small events in sequence: a message begins, text deltas stream
in, a text is edited as a whole, or an answer is regenerated from scratch.
Folding a message's events leaves its last text.  The messages of a
conversation are then put in order and rendered with a chat template, along
with the spans that training loss applies to.

Template: ``<s>[ROLE]role[/ROLE]text</s>`` for each turn, with any string in a
role or text that could be read as a marker escaped by one more backslash
after its first character.  Reading back removes exactly that backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that a chat template may use to steer a model.  A backslash run
# after the first character is part of the pattern, so escapes nest.
_MARKERS = r"/?s>|/?INST\]|/?ROLE\]|\||<SYS>>|</SYS>>"
ESCAPE = rf"([<\[])(\\*)(?={_MARKERS})"
UNESCAPE = rf"([<\[])\\(\\*)(?={_MARKERS})"
NO_ROLE = "|null|"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPE, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, UNESCAPE, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id``, ``turn``, ``copy``, ``role``, ``text`` of an event log.

    ``events`` has ``conv_id``, ``turn``, ``copy`` (tells apart messages that
    share a turn), ``seq``, ``kind``, ``role`` and ``text``.  Kinds: ``begin``
    opens a message and names its role; ``delta`` appends text; ``edit``
    replaces the text so far; ``regenerate`` drops it.  Null text counts as
    empty.  Repeated events (same sequence number) count once.  Events are
    grouped by message, so a long conversation is folded by many tasks.
    """
    last_reset = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    parts = F.collect_set(F.when(F.col("kind").isin("delta", "edit"), F.struct(
        "seq", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "turn", "copy").agg(
        F.max(F.when(F.col("kind") == "begin", F.col("role"))).alias("role"),
        last_reset.alias("since"), parts.alias("parts"))
    live = F.filter("parts", lambda p: p["seq"] >= F.coalesce(F.col("since"), p["seq"]))
    text = F.array_join(F.transform(F.sort_array(live), lambda p: p["text"]), "")
    return folded.select("conv_id", "turn", "copy", "role", text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_spans``.

    Turns go by ``turn``, null turns first, then by role and text.  A span
    is the ``start`` (from 0) and ``length`` in characters of an assistant's
    escaped text within ``formatted``.
    """
    def marked(t: Column) -> Column:
        role = F.coalesce(escape(t["role"]), F.lit(NO_ROLE))
        return F.struct(F.concat(F.lit("<s>[ROLE]"), role, F.lit("[/ROLE]")).alias("head"),
                        escape(t["text"]).alias("body"),
                        F.coalesce(t["role"] == LOSS_ROLE, F.lit(False)).alias("loss"))

    chats = (messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("t"))
             .select("conv_id", F.transform("t", marked).alias("turns")))
    tail = "</s>"
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).cast("long").alias("end"),
                          F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda seen, t: F.struct(
            (seen["end"] + F.length(t["head"]) + F.length(t["body"]) + len(tail)).alias("end"),
            F.when(t["loss"], F.concat(seen["spans"], F.array(F.struct(
                (seen["end"] + F.length(t["head"])).alias("start"),
                F.length(t["body"]).cast("long").alias("length"))))).otherwise(seen["spans"]).alias("spans")),
        lambda seen: seen["spans"])
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(tail))), "")
    return chats.select("conv_id", text.alias("formatted"), spans.alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The turns of a rendered chat as an array of ``role`` and ``text``."""
    inner = F.substring(formatted, F.lit(len("<s>[ROLE]") + 1),
                        F.length(formatted) - len("<s>[ROLE]") - len("</s>"))

    def turn(part: Column) -> Column:
        cut = F.instr(part, F.lit("[/ROLE]"))
        role = F.substring(part, F.lit(1), cut - 1)
        return F.struct(
            F.when(role != NO_ROLE, unescape(role)).alias("role"),
            unescape(F.substring(part, cut + len("[/ROLE]"), F.length(part))).alias("text"))

    return F.transform(F.split(inner, r"</s><s>\[ROLE\]"), turn)


def chat_digests(events: DataFrame) -> DataFrame:
    """Turn and loss digests of every chat, read back from its rendered text."""
    chats = render(fold_events(events))
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    read = chats.select("conv_id", read_back(F.col("formatted")).alias("turns"), loss.alias("loss"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
