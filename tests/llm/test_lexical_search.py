"""Ranked search against scoring every document in full; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm import lexical_search
from tidemark.llm.lexical_search import benchmark_matches, ranked_search

DRAW = random.Random(11)
WORDS = ["the"] * 30 + ["of"] * 9 + [f"w{n}" for n in range(60)] + ["Größe", "ÀB", "x9", "日本", "İ", "W1"]
TEXTS = [None, "", "...", "the"] + [
    " ".join(DRAW.choices(WORDS, k=DRAW.randrange(1, 60))) + DRAW.choice(["", "!", "-w5/w6"]) for _ in range(300)]
DOCS = [*enumerate(TEXTS * 2), (7, "w1 w2"), (None, "w1 w2"), (None, None)]
ITEMS = [(n, " ".join(DRAW.choices(WORDS, k=12))) for n in range(8)] + [
    (8, None), (9, "unheard-of"), (10, "w1"), (10, "w2"), (None, "The w3"), (12, "w1 " * 500)]


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]


def scored_in_full(docs, items, best):
    held = [(i, Counter(terms(text))) for i, text in docs]
    held = [(i, count, count.total()) for i, count in held if count]
    every, all_terms = len(held), sum(size for *_, size in held)
    holding = Counter(term for _, count, _ in held for term in count)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    result = []
    for item, wanted in queries.items():
        scores = []
        for i, count, size in held:
            length = 50 + 50 * size * every // all_terms
            score = sum(math.floor(1000 * math.log((2 * every + 2) / (2 * holding[term] + 1)))
                        * (10 ** 9 * count[term] // (1000 * count[term] + 20 * length)) for term in wanted if term in count)
            if score > 0:
                scores.append((-score, i is None, i))
        scores.sort(key=lambda row: (row[0], row[1], row[2] or 0))
        result += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(scores[:best], 1)]
    return Counter(result)


@pytest.mark.parametrize("best,block,at_once", [(50, 50_000, 5_000), (3, 20, 4), (1000, 50_000, 5_000)])
def test_search_equals_full_scoring(spark, monkeypatch, best, block, at_once):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    docs = spark.createDataFrame([(i, t, "q") for i, t in DOCS], "doc_id long, text string, query string").repartition(3)
    items = spark.createDataFrame([(i, t, 0) for i, t in ITEMS], "item_id long, text string, score int")
    found = ranked_search(docs, items, best=best, at_once=at_once)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == scored_in_full(DOCS, ITEMS, best)


def test_tables_without_rows_find_nothing(spark, tmp_path):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for name, some_docs, some_items in (("a", docs.limit(0), items), ("b", docs, items.limit(0))):
        some_docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        some_items.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        assert benchmark_matches(spark, f"{tmp_path}/{name}").count() == 0
