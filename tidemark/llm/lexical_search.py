"""Ranked word search over all documents, a term at a time with few accumulators.

The documents are read once for postings of the queries' terms, which give
the exact corpus counts.  Then every task scores its own documents, a block
at a time.  For each query it goes through the terms from the rarest to the
most frequent and keeps one accumulator for each document met.  Once the
terms still to come cannot lift a new document to the k-th best partial
score, no accumulators are added, and only those there are updated, exactly.
The tasks' best documents are then ranked together.  The result equals that
of scoring every document in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import documents
from tidemark.session import store

BEST = 50
# Queries searched in one pass over the documents; more are searched in several.
QUERIES_AT_ONCE = 5_000
# Documents scored together in a task, which bounds its accumulators.
BLOCK_DOCUMENTS = 50_000

# Terms are runs of ASCII letters, digits and all characters beyond ASCII;
# A-Z count as a-z.
_AS_TERMS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included; none for a null text."""
    return (text or "").encode().translate(_AS_TERMS).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def postings(docs: DataFrame, id_column: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, ``size`` (number of terms) and the vocabulary's ``terms`` with their ``counts`` for every row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for value in batch[1]:
                words = terms_of(value.as_py())
                known = Counter(filter(None, map(vocabulary.get, words)))
                sizes.append(len(words))
                terms.append(list(known))
                counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["id", "size", "terms", "counts"])

    return docs.select(F.col(f"`{id_column}`").cast("long"), F.col(f"`{text}`")).mapInArrow(
        count, "id long, size long, terms array<int>, counts array<int>")


@dataclass
class Best:
    """The best documents found so far for one query, best first."""

    size: int
    ids: list[int | None] = field(default_factory=list)
    scores: list[int] = field(default_factory=list)

    @property
    def to_reach(self) -> int:
        """The score that a further document needs at least."""
        return self.scores[-1] if len(self.scores) == self.size else 1

    def add(self, ids: list[int | None], scores: list[int]) -> None:
        rows = sorted(zip(self.scores + scores, self.ids + ids), key=lambda row: (-row[0], row[1] is None, row[1] or 0))
        self.scores, self.ids = map(list, zip(*rows[:self.size])) if rows else ([], [])


class Block:
    """Postings of some documents by term, each with what it adds to the score."""

    def __init__(self, table: pa.Table, weights: np.ndarray, documents: int, all_terms: int):
        self.ids = table["id"]
        held, counts = (pa.concat_arrays(table[name].chunks) for name in ("terms", "counts"))
        terms, counts = held.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        holder = np.repeat(np.arange(len(table)), np.diff(held.offsets.to_numpy()))
        length = 50 + 50 * table["size"].to_numpy() * documents // all_terms
        adds = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length[holder]))
        order = np.argsort(terms, kind="stable")
        self.holders, self.adds = holder[order], adds[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        present = np.flatnonzero(np.diff(self.starts))
        if len(present):
            self.most[present] = np.maximum.reduceat(self.adds, self.starts[present])

    def search(self, terms: list[int], best: Best) -> None:
        """Adds this block's documents to ``best``; ``terms`` go from the rarest to the most frequent."""
        scores = np.zeros(len(self.ids), np.int64)
        still = int(self.most[terms].sum())
        growing = True
        for term in terms:
            part = slice(self.starts[term], self.starts[term + 1])
            holders, adds = self.holders[part], self.adds[part]
            if growing:
                growing = still >= self._to_reach(scores, best)
            if not growing:
                there = scores[holders] > 0
                holders, adds = holders[there], adds[there]
            scores[holders] += adds
            still -= int(self.most[term])
        found = np.flatnonzero(scores >= self._to_reach(scores, best))
        best.add(self.ids.take(found).to_pylist(), scores[found].tolist())

    @staticmethod
    def _to_reach(scores: np.ndarray, best: Best) -> int:
        met = scores[scores > 0]
        if len(met) < best.size:
            return best.to_reach
        return max(best.to_reach, int(np.partition(met, len(met) - best.size)[-best.size]))


def _search(docs: DataFrame, queries: dict, id_column: str, text: str, best: int) -> DataFrame:
    """The best documents of each task for every query: ``query`` (number), ``id``, ``score``."""
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*queries.values())), 1)}
    held = store(postings(docs, id_column, text, vocabulary).filter("size > 0"), "postings")
    documents, all_terms = held.agg(F.count(F.lit(1)), F.sum("size")).first()
    # One row for each term of the queries at most.
    holding = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([0] + [term_weight(documents, holding.get(n, 0)) for n in vocabulary.values()])
    plans = [sorted((vocabulary[term] for term in terms if vocabulary[term] in holding),
                    key=lambda n: (holding[n], n)) for terms in queries.values()]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(best) for _ in plans]

        def search(block: list[pa.RecordBatch]) -> None:
            if block:
                postings = Block(pa.Table.from_batches(block), weights, documents, all_terms)
                for terms, top in zip(plans, found):
                    postings.search(terms, top)

        block: list[pa.RecordBatch] = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= BLOCK_DOCUMENTS:
                search(block)
                block = []
        search(block)
        for query, top in enumerate(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(top.ids), pa.int32()), pa.array(top.ids, pa.int64()),
                 pa.array(top.scores, pa.int64())], ["query", "id", "score"])

    return held.mapInArrow(score, "query int, id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, id_column: str = "doc_id", text: str = "text",
                  query_id: str = "item_id", query_text: str = "text", best: int = BEST,
                  at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``best`` documents of every query: the query's id, ``rank`` (from 1), the document's id and ``score``.

    Documents of equal score stand by id, null ids last.  Rows of ``docs`` with
    equal ids are documents of their own.  Rows of ``queries`` with equal ids
    are one query with the terms of all.  A document without a term of the
    query is not ranked, so null and empty texts find nothing and are not found.
    """
    parts = -(-queries.count() // at_once)
    key, texts = F.col(f"`{query_id}`"), F.col(f"`{query_text}`")
    ranked = []
    for part in range(parts):
        block = queries.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == part).select(key, texts).collect()
        terms: dict = {}
        for query, words in block:
            terms.setdefault(query, set()).update(terms_of(words))
        if any(terms.values()):
            found = _search(docs, terms, id_column, text, best)
            names = docs.sparkSession.createDataFrame(
                list(enumerate(terms)), f"query int, name {queries.schema[query_id].dataType.simpleString()}")
            ranked.append(found.join(F.broadcast(names), "query"))
    if not ranked:
        return docs.sparkSession.createDataFrame(
            [], f"`{query_id}` {queries.schema[query_id].dataType.simpleString()}, rank int, `{id_column}` long, score long")
    rows = ranked[0]
    for more in ranked[1:]:
        rows = rows.union(more)
    order = Window.partitionBy("name").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
            .select(F.col("name").alias(query_id), "rank", F.col("id").alias(id_column), "score"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that share the most telling words with each benchmark item."""
    return ranked_search(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
