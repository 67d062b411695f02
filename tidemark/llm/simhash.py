"""Near-duplicate detection by SimHash with a multi-index over the fingerprint.

A document's 64-bit fingerprint is the majority vote of its word shingles'
hashes.  Two fingerprints are linked when at most ``max_bits`` bits differ.
The fingerprint is cut into two segments of 32 bits, each with its own index
table.  If two fingerprints differ in two bits, either their first segments
differ in one bit at most, or their second segments are equal.  So a search
probes the first table with the 33 values within one bit and the second with
one value, and checks the complete distance of what it finds.

Many distinct fingerprints can share a segment (a large family of near
copies does).  Such crowded index entries hand out no pairs.  The
fingerprints that reach one are matched by their whole words instead: two
words within two bits share a word that is within one bit of both, and at
most 65 fingerprints meet at such a word.  Linking each to the smallest there
connects the same groups with no more than 65 links a fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import documents, new_name, utf8
from tidemark.session import stage, store

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Index entries with more fingerprints than this are matched by whole words.
CROWDED = 32


def majority_bits(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.fromiter((digest(s, seed) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(majority.view(np.int64)[0])


def fingerprint(text: str | Column, width: int = SHINGLE_WORDS) -> Column:
    """Column expression for the fingerprint of a text; a null text counts as empty."""
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([majority_bits(t.as_py(), width) for t in texts], pa.int64())

    return F.arrow_udf(of, "long").asNondeterministic()(utf8(text))


def _flips(low: int, high: int) -> list[Column]:
    """Masks for no change and for each single bit from ``low`` up to ``high``."""
    top = [1 << bit for bit in range(min(high, 63)) if bit >= low]
    return [F.lit(flip).cast("long") for flip in [0, *top, *[-1 << 63] * (high == 64)]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` between distinct 64-bit words in column ``word``.

    The links connect exactly the words that a chain of steps of at most
    ``max_bits`` (0 to 2) differing bits connects.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    first, second = F.shiftrightunsigned("word", 32), F.col("word").bitwiseAND(F.lit(0xFFFFFFFF))
    as_entries = F.explode(F.array(
        F.struct(F.lit(0).alias("segment"), first.alias("value")),
        F.struct(F.lit(1).alias("segment"), second.alias("value"))))
    entries = prints.select("word", as_entries.alias("e")).select("e.*", "word")
    # One bit is tried in the first segment only when two may differ.
    near = [F.struct(F.lit(0).alias("segment"), first.bitwiseXOR(flip).alias("value"))
            for flip in _flips(0, 32 if max_bits == 2 else 0)]
    same = F.struct(F.lit(1).alias("segment"), second.alias("value"))
    probes = (prints.select(F.col("word").alias("a"), F.explode(F.array(*near, same)).alias("e"))
              .select("e.*", "a"))

    sizes = entries.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("size"))
    table = (entries.join(sizes, ["segment", "value"])
             .groupBy("segment", "value", F.when(F.col("size") <= crowded, F.col("word")).alias("b"))
             .agg(F.count(F.lit(1)).alias("size")).drop("size"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = stage(probes.join(table, ["segment", "value"])
                  .filter(F.col("b").isNull() | ((F.col("a") > F.col("b")) & (distance <= max_bits)))
                  .select("a", "b"))

    around = F.explode(F.array(*(F.col("a").bitwiseXOR(flip)
                                 for flip in _flips(0, 64 if max_bits else 0)))).alias("between")
    meeting = (found.filter("b is null").select("a").distinct().select("a", around)
               .groupBy("between").agg(F.collect_list("a").alias("words")).filter("size(words) > 1"))
    whole = (meeting.select(F.array_min("words").alias("b"), F.explode("words").alias("a"))
             .filter((F.col("a") != F.col("b")) & (distance <= max_bits)).select("a", "b"))
    return found.filter("b is not null").union(whole)


def near_duplicates(prints: DataFrame, id_column: str = "doc_id", word: str = "word",
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``word``, ``root`` and ``component_id`` for every distinct fingerprint of ``prints``.

    ``root`` is the smallest fingerprint reachable over links and names the
    group.  ``component_id`` is the smallest id in the group; null only
    where no row of the group has an id.
    """
    nodes = stage(prints.groupBy(F.col(word).alias("word")).agg(F.min(id_column).alias("least")))
    roots = connected_components(near_links(nodes.select("word"), max_bits))
    named = nodes.join(roots.withColumnRenamed("node", "word"), "word", "left")
    named = named.select("word", "least", F.coalesce("root", "word").alias("root"))
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return named.join(groups, "root").select(F.col("word").alias(word), "root", "component_id")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    prints = stage(documents(spark, root).select("doc_id", fingerprint("text").alias("word")))
    return (prints.join(near_duplicates(prints), "word")
            .select("doc_id", F.lower(F.lpad(F.hex("word"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                           width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group, columns unchanged.

    The row with the smallest id stays (null ids last); of several rows
    with that id, the first read stays.  The rows are numbered once and
    stored with their numbers, which then name the rows to remove.
    """
    position, word = new_name(docs, "position"), new_name(docs, "fingerprint")
    placed = store(docs.withColumn(position, F.monotonically_increasing_id())
                   .withColumn(word, fingerprint(F.col(f"`{text}`"), width)), "numbered")
    prints = placed.select(F.col(f"`{id_column}`").alias("id"), F.col(position).alias("position"),
                           F.col(word).alias("word"))
    groups = near_duplicates(prints, "id", "word", max_bits).select("word", "root")
    grouped = stage(prints.join(groups, "word"))
    first = grouped.groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "position")).alias("first"))
    others = (grouped.join(first, "root").filter(F.col("position") != F.col("first.position"))
              .select(F.col("position").alias(position)))
    return placed.join(others, position, "left_anti").select(*(f"`{c}`" for c in docs.columns))
