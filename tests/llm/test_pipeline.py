"""The corpus pipeline from its first stage to packed sequences."""

import re
from collections import Counter

import corpus_pipeline


def test_documents_become_full_sequences(spark, sf_small):
    docs = {row.doc_id: row.text for row in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, sf_small).collect()
    kept = {piece.doc_id for piece in pieces}
    assert len(docs) / 2 < len(kept) < len(docs) and kept <= set(docs)
    copies = Counter(re.sub(r"\s+", " ", docs[i]) for i in kept)
    assert max(copies.values()) == 1
    tokens = Counter()
    for piece in pieces:
        tokens[piece.sequence_id] += piece.length
    assert all(n <= 2048 and n.bit_count() == 1 for n in tokens.values())


def test_no_documents_give_no_sequences(spark, sf_small, tmp_path):
    empty = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
