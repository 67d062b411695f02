"""The similarity join against a comparison of every pair of texts.

All texts are made up for the test: families of near copies, of which some
members differ so much that only other members link them.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidemark.llm.set_join import shingle_set, similar_document_groups, similar_documents

SCHEMA = "doc_id long, text string, doc int, root string, node string, first int"


def made_up_texts():
    draw = random.Random(8)
    texts = [None, "", " \n", "one", "ONE", "one two three", "One\ttwo  three", "one two three four"]
    for family in range(4):
        text = [f"w{family}x{draw.randrange(900)}" for _ in range(120)]
        for _ in range(40):
            # Every copy starts from an earlier one, so the ends of a chain differ.
            text = list(text)
            text[draw.randrange(120)] = f"new{draw.randrange(10 ** 6)}"
            texts.append(" ".join(text))
    texts += [" ".join(f"r{draw.randrange(50)}" for _ in range(30)) for _ in range(40)]
    texts.append(" ".join(f"long{n % 7000}" for n in range(20_000)))
    return texts + texts[5:30]


ROWS = [*enumerate(made_up_texts()), (None, "one two three"), (None, "no id at all here"), (3, "one"), (None, None)]


def by_pairs(rows, percent=80):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({" ".join(words[n:n + 4]) for n in range(max(1, len(words) - 3))} if words else set())
    groups = [{n} for n in range(len(rows))]
    for a, one in enumerate(sets):
        for b, two in enumerate(sets[:a]):
            if one and two and groups[a] is not groups[b] and 100 * len(one & two) >= percent * len(one | two):
                groups[a] |= groups[b]
                for n in groups[b]:
                    groups[n] = groups[a]
    names = [min((rows[n][0] for n in group if rows[n][0] is not None), default=None) for group in groups]
    return Counter((i, len(s), name) for (i, _), s, name in zip(rows, sets, names))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "r", "n", 2) for i, t in ROWS], SCHEMA)


# Few documents to a node force deeper branching and comparison in blocks.
@pytest.mark.parametrize("most", [256, 5])
def test_groups_equal_those_of_all_pairs(docs, most):
    assert Counter(map(tuple, similar_documents(docs, most=most).collect())) == by_pairs(ROWS)


def test_table_query_marks_one_row_of_each_group(spark, docs, tmp_path):
    docs.filter("doc_id is not null").write.parquet(f"{tmp_path}/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    rows = similar_document_groups(spark, str(tmp_path)).collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    assert {row.component_id for row in rows} == {row.doc_id for row in rows if row.kept}
    assert similar_document_groups(spark, f"{tmp_path}/empty").count() == 0


def test_shingles_of_short_texts():
    assert len(shingle_set(b"")) == 0
    assert len(shingle_set(b"a b")) == len(shingle_set(b"a b c d")) == 1
    assert shingle_set(b"a b").tolist() != shingle_set(b"b a").tolist()
    assert len(shingle_set(b"a a a a a a a")) == 1
