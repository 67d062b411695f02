"""Near-duplicate documents by a chosen-path join of their shingle sets.

Each document is the set of its distinct word shingles.  A join tree branches
the documents by minwise tokens: a node picks one or two hash functions, and
documents with the same smallest token under a function share a child.  On
average a document goes to ``1 / similarity`` children, so similar pairs stay
together at every depth while others part.  Nodes with few documents are
compared exhaustively; larger ones are branched further.  Independent trees
are repeated until a pair at the threshold meets with the target recall.

What a node compares are sketches of 1,024 minwise bits.  Pairs that may reach
the threshold are confirmed on the full sets.  Two passes keep the work small
where thousands of near copies meet.  The first links every document of a node
to the node's first one.  The second compares only documents that are still in
different groups, in blocks of a fixed size whatever the node's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import documents, utf8
from tidemark.session import stage, store

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
# A pair at the threshold meets in one tree with a chance above 0.4, so in one of these with 0.998.
TREES = 12
# Levels branched before nodes are counted, and levels in all.
LEVELS_AT_ONCE = 3
LEVELS = 9
# Documents of a node that is no longer branched.
NODE_DOCUMENTS = 256
# Nodes too large at the last level are compared in blocks of so many times as many, some documents at a time.
BLOCK_NODES = 8
AT_A_TIME = 64
# Hash functions.  The trees branch by the first ones; each gives the sketch one bit.
FUNCTIONS = 1024
BRANCHING = 64
# Standard deviations that a sketch may lie below the threshold.  Of pairs exactly at it, 0.1 % lie lower.
MARGIN = 3

FACTORS = np.random.default_rng(12).integers(1 << 31, size=FUNCTIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; empty for a text without words."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    return np.unique(reduce(lambda mixed, at: mixed * WORD_FACTOR + hashes[at:at + count],
                            range(width), np.full(count if width else 0, width, np.uint64)))


def minwise(tokens: np.ndarray) -> np.ndarray:
    """The smallest value that a set's tokens take under each hash function."""
    short = (tokens >> np.uint64(32)).astype(np.uint32)[:, None]
    return reduce(np.minimum, ((short[at:at + 1024] * FACTORS).min(axis=0) for at in range(0, len(short), 1024)))


def traits(texts: pa.Array, width: int) -> pa.Array:
    """Size, digest, branching values and sketch of each text's set."""
    sizes, digests, values, sketches = [], [], [], []
    for text in texts:
        tokens = shingle_set(text.as_py(), width)
        low = minwise(tokens) if len(tokens) else np.zeros(FUNCTIONS, np.uint32)
        sizes.append(len(tokens))
        digests.append(xxhash.xxh3_128_digest(tokens.tobytes()))
        values.append(low[:BRANCHING].tobytes())
        # The top bit of a smallest value is nearly always zero, so mix before taking a bit.
        sketches.append(np.packbits((low * np.uint32(0x85EBCA6B)) >> np.uint32(31)).tobytes())
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(values, pa.binary()),
         pa.array(sketches, pa.binary())], ["n_shingles", "digest", "values", "sketch"])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def branched(members: DataFrame, percent: int, levels: int = LEVELS_AT_ONCE) -> DataFrame:
    """Rows ``node``, ``doc`` some levels further down, from rows ``node``, ``doc``, ``values``."""
    again = np.uint64((100 / percent - 1) * (1 << 16))

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch[0].to_numpy().view(np.uint64)
            rows = np.arange(len(nodes))
            values = np.frombuffer(b"".join(batch[2].to_pylist()), np.uint32).reshape(-1, BRANCHING)
            for _ in range(levels):
                draw = _mixed(nodes)
                first = draw % np.uint64(BRANCHING)
                other = (first + np.uint64(1) + (draw >> np.uint64(48)) % np.uint64(BRANCHING - 1)) % np.uint64(BRANCHING)
                twice = ((draw >> np.uint64(24)) & np.uint64(0xFFFF)) < again
                chosen = np.concatenate((first, other[twice]))
                rows, nodes = np.concatenate((rows, rows[twice])), np.concatenate((nodes, nodes[twice]))
                nodes = _mixed(nodes + _mixed((chosen << np.uint64(32)) + values[rows, chosen.astype(int)]))
            yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), batch[1].take(pa.array(rows))],
                                             ["node", "doc"])

    return members.select("node", "doc", "values").mapInArrow(branch, "node long, doc long")


def tree_nodes(sets: DataFrame, percent: int, trees: int, levels: int, most: int) -> DataFrame:
    """The nodes at which branching ends: ``node``, ``doc`` and the node's ``size`` and ``first`` document.

    Branching ends at ``most`` documents or after all ``levels``.  Nodes
    with one document are left out.
    """
    roots = F.explode(F.array(*(F.lit(tree).cast("long") for tree in range(1, trees + 1))))
    members = branched(sets.select(roots.alias("node"), "doc", "values"), percent)
    ends = []
    for depth in range(LEVELS_AT_ONCE, levels + 1, LEVELS_AT_ONCE):
        members = stage(members)
        sizes = members.groupBy("node").agg(F.count("doc").alias("size"), F.min("doc").alias("first"))
        found = stage(members.join(sizes.filter("size > 1"), "node"))
        large = found.filter(F.col("size") > most)
        if depth + LEVELS_AT_ONCE > levels or large.isEmpty():
            return reduce(DataFrame.union, ends, found)
        ends.append(found.filter(F.col("size") <= most))
        members = branched(large.join(sets.select("doc", "values"), "doc"), percent)
    raise ValueError(f"levels must be {LEVELS_AT_ONCE} or more")


def equal_bits_needed(percent: int) -> int:
    """Equal sketch bits of a pair at the threshold, less the margin."""
    share = (1 + percent / 100) / 2
    return int(FUNCTIONS * share - MARGIN * (FUNCTIONS * share * (1 - share)) ** 0.5)


def candidates(nodes: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, most: int) -> DataFrame:
    """Pairs ``a``, ``b`` that share a node, lie in different ``groups`` and have similar sketches.

    Most documents of a large node are in one group by now.  Each document
    outside it is compared with all of the node.  Both sides are cut into
    blocks of a fixed size, so a task's memory is bounded.  Of all
    nodes that a pair shares, the smallest hands it out.
    """
    grouped = (nodes.select("node", "doc").join(groups, F.col("doc") == groups["node_"], "left")
               .select("node", "doc", F.coalesce("root", "doc").alias("root")))
    parts = grouped.groupBy("node", "root").count()
    facts = (parts.groupBy("node").agg(F.sum("count").alias("size"), F.max("count").alias("main_size"),
                                       F.max_by("root", F.struct("count", "root")).alias("main"))
             .filter("size > main_size"))
    blocks = lambda size: F.ceil(size / (most * BLOCK_NODES)).cast("long")
    mixed = stage(grouped.join(facts, "node").withColumn("in_main", F.col("root") == F.col("main")))
    shared = mixed.groupBy("doc").agg(F.collect_list("node").alias("nodes"))
    mixed = (mixed.join(sets.select("doc", "n_shingles", "sketch").join(shared, "doc"), "doc")
             .withColumn("across", blocks(F.col("size"))).withColumn("down", blocks(F.col("size") - F.col("main_size"))))
    place = F.xxhash64("doc")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    facts_of = ("node", "doc", "root", "in_main", "nodes", "n_shingles", "sketch")
    all_of = mixed.select(*facts_of, F.pmod(place, "across").alias("x"), every("down").alias("y"), F.lit(False).alias("outside"))
    outside = (mixed.filter(~F.col("in_main"))
               .select(*facts_of, every("across").alias("x"), F.pmod(place, "down").alias("y"), F.lit(True).alias("outside")))
    block = ["node", "x", "y"]
    needed = equal_bits_needed(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest else table
            place = np.stack([table[name].to_numpy() for name in block])
            starts = np.flatnonzero(np.concatenate(([True], (place[:, 1:] != place[:, :-1]).any(axis=0))))
            yield pairs(table.slice(0, starts[-1]), starts)
            rest = table.slice(starts[-1])
        if rest:
            yield pairs(rest, np.array([0, len(rest)]))

    def pairs(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        found = [np.empty((2, 0), np.int64)]
        if len(table):
            doc, root, size = (table[name].to_numpy() for name in ("doc", "root", "n_shingles"))
            outside, in_main = table["outside"].to_numpy(), table["in_main"].to_numpy()
            nodes = lru_cache(None)(lambda row: frozenset(table["nodes"][row].as_py()))
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(table), -1)
            for start, end in zip(starts[:-1], starts[1:]):
                first = start + int(np.count_nonzero(~outside[start:end]))
                right, node = slice(start, first), table["node"][start].as_py()
                for at in range(first, end, AT_A_TIME):
                    left = slice(at, min(at + AT_A_TIME, end))
                    apart = np.bitwise_count(sketch[left, None] ^ sketch[None, right]).sum(axis=2, dtype=np.int64)
                    sizes = size[left, None], size[None, right]
                    # Two documents outside the main group meet on either side.
                    once = in_main[None, right] | (doc[left, None] > doc[None, right])
                    similar = ((apart <= FUNCTIONS - needed) & (root[left, None] != root[None, right]) & once
                               & (100 * np.minimum(*sizes) >= percent * np.maximum(*sizes)))
                    a, b = np.nonzero(similar)
                    smallest = np.array([min(nodes(i) & nodes(j)) == node for i, j in
                                         zip((a + at).tolist(), (b + start).tolist())], bool)
                    found.append(np.stack((doc[left][a[smallest]], doc[right][b[smallest]])))
        a, b = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    return (all_of.union(outside).repartition(*block).sortWithinPartitions(*block, "outside")
            .mapInArrow(compare, "a long, b long"))


def first_pairs(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a document and the first one of its node, where the sketches are similar."""
    words = range(1, FUNCTIONS // 8, 8)
    facts = sets.select("doc", "n_shingles", F.array(*(
        F.conv(F.hex(F.substring("sketch", at, 8)), 16, -10).cast("long") for at in words)).alias("bits"))
    one, two = facts.alias("one"), facts.alias("two")
    apart = reduce(Column.__add__, (F.bit_count(F.col("one.bits")[at].bitwiseXOR(F.col("two.bits")[at]))
                                    for at in range(len(words))))
    sizes = "one.n_shingles", "two.n_shingles"
    return (nodes.filter("doc <> first").select(F.col("doc").alias("a"), F.col("first").alias("b")).distinct()
            .join(one, F.col("a") == F.col("one.doc")).join(two, F.col("b") == F.col("two.doc"))
            .filter((apart <= FUNCTIONS - equal_bits_needed(percent))
                    & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))).select("a", "b"))


def full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``doc`` and ``tokens`` of the ``wanted`` documents, worked out again from their texts.

    ``docs`` has ``id``, ``text`` and ``text_key``; ``wanted`` names each
    set's first row by ``id`` and ``text_key``.
    """
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), width).view(np.int64) for t in texts], pa.list_(pa.int64()))

    named = wanted.select("doc", F.col("first.id").alias("id_"), F.col("first.text_key").alias("text_key"))
    rows = docs.join(named, (docs["text_key"] == named["text_key"]) & docs["id"].eqNullSafe(named["id_"]))
    return (rows.select("doc", utf8("text").alias("text")).dropDuplicates(["doc"])
            .select("doc", F.arrow_udf(tokens, "array<long>")("text").alias("tokens")))


def confirmed(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    one, two = tokens.toDF("a", "one"), tokens.toDF("b", "two")
    shared = F.size(F.array_intersect("one", "two"))
    return (pairs.join(one, "a").join(two, "b")
            .filter(100 * shared >= percent * (F.size("one") + F.size("two") - shared)).select("a", "b"))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                      percent: int = SIMILAR_PERCENT, trees: int = TREES, levels: int = LEVELS,
                      most: int = NODE_DOCUMENTS) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked if the intersection of their shingle sets is at
    least ``percent`` of the union.  ``component_id`` is the smallest id
    reachable over links, the row's own included.  A text with fewer words
    than ``width`` has one shingle.  One without words, or null, has none and
    is linked with nothing.  Null ids come last.
    """
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    source = source.withColumn("text_key", F.xxhash64("text"))
    rows = store(source.select("id", "text_key", F.arrow_udf(
        lambda texts: traits(texts, width),
        "struct<n_shingles: long, digest: binary, values: binary, sketch: binary>")(utf8("text")).alias("t"))
        .select("id", "text_key", "t.*"), "sets")
    sets = store(rows.filter("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "text_key")).alias("first"),
        *(F.first(name).alias(name) for name in ("n_shingles", "values", "sketch")))
        .withColumn("doc", F.monotonically_increasing_id()), "distinct-sets")
    nodes = stage(tree_nodes(sets, percent, trees, levels, most))

    def links(pairs: DataFrame) -> DataFrame:
        pairs = stage(pairs)
        wanted = sets.join(pairs.select("a").union(pairs.select("b")).distinct().toDF("doc"), "doc")
        return stage(confirmed(pairs, stage(full_sets(source, wanted, width)), percent))

    stars = links(first_pairs(nodes, sets, percent))
    groups = stage(connected_components(stars))
    more = links(candidates(nodes, groups.withColumnRenamed("node", "node_"), sets, percent, most))
    roots = connected_components(groups.toDF("a", "b").union(more))

    named = sets.select("digest", "doc", "first").join(roots, F.col("doc") == F.col("node"), "left")
    named = stage(named.select("digest", "first", F.coalesce("root", "doc").alias("root")))
    smallest = named.groupBy("root").agg(F.min("first").alias("first"))
    found = named.select("digest", "root").join(smallest, "root").select("digest", F.col("first.id").alias("component_id"))
    return rows.filter("n_shingles > 0").join(found, "digest").select("id", "n_shingles", "component_id").union(
        rows.filter("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document, and whether it is the one that stays."""
    found = similar_documents(documents(spark, root))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
