"""Document quality from weak labels.

Several rough checks each call a document good, bad or stay silent.  Nobody
says how far to trust them: expectation-maximisation estimates every check's
accuracy from how the checks agree over all documents.  The result is a
probability of good quality for each pattern of votes.  These soft labels
train a linear scorer over hashed word shapes, which judges every document by
its whole text.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import documents, new_name, utf8

# The scorer is fitted on about this many documents, drawn by a hash of the
# text.  Votes are counted over all documents.
TRAINING_DOCUMENTS = 4000
FEATURES = 1 << 12
THRESHOLD = 0.5


SIGNS = b"!#$%&*+/<=>@^_{|}~"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STOPS = b".!?"


def votes(text: bytes) -> tuple[int, ...]:
    """One vote per check: 1 for good, 0 for bad, -1 for silent."""
    words, size = text.split(), len(text)
    if not words:
        return (0,) * 6

    def share(characters: bytes) -> float:
        return 1 - len(text.translate(None, characters)) / size

    def vote(bad: bool, good: bool) -> int:
        return 0 if bad else 1 if good else -1

    n, signs, capitals, stops = len(words), share(SIGNS), share(CAPITALS), share(STOPS)
    distinct = len(set(words)) / n
    return (vote(signs > 0.06, signs < 0.02),
            vote(capitals > 0.3, capitals < 0.1),
            vote(distinct < 0.35 and n > 20, distinct > 0.5),
            vote(stops == 0 and n > 20, 0.002 < stops < 0.06),
            vote(n < 5, n > 40),
            vote(size / n > 16, size / n < 12))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of good quality for each vote pattern (1, 0 or -1 for silent).

    Each check has one rate of saying good on good documents and one on bad
    ones.  Estimation starts from unanimous patterns as good and alternates
    between documents' labels and checks' rates.  A prior as heavy as the
    data says that a check seldom calls a good document bad; without it, the
    label would follow whichever kind of bad document most checks notice.
    """
    said, good = patterns >= 0, patterns == 1
    label = np.where((patterns == 0).any(axis=1), 0.05, 0.95)
    prior = counts.sum()
    for _ in range(rounds):
        fine, poor = label * counts, (1 - label) * counts
        odds = np.full(len(patterns), np.log((fine.sum() + 1) / (poor.sum() + 1)))
        for check in range(patterns.shape[1]):
            on, yes = said[:, check], good[:, check]
            on_fine = (fine[yes].sum() + 0.999 * prior) / (fine[on].sum() + prior)
            on_poor = (poor[yes].sum() + 1) / (poor[on].sum() + 2)
            odds += np.where(yes, np.log(on_fine / on_poor),
                             np.where(on, np.log((1 - on_fine) / (1 - on_poor)), 0.0))
        after = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(after - label).max() < 1e-6:
            return after
        label = after
    return label


# Letters become a or A, digits 0; other ASCII signs stay as they are.
_SHAPES = bytes(97 if 97 <= c < 123 or c > 127 else 65 if 65 <= c < 91 else 48 if 48 <= c < 58 else c
                for c in range(256))
_RUNS = re.compile(rb"([aA0])\1+")


def place(name: bytes) -> int:
    return xxhash.xxh64_intdigest(name) % (FEATURES - 1) + 1


def features(text: bytes) -> dict[int, float]:
    """Hashed features: shares of word shapes, and how often words repeat."""
    words = text.split()
    if not words:
        return {0: 1.0}
    found: dict[int, float] = {0: 1.0}
    for shape, n in Counter(text.translate(_SHAPES).split()).items():
        at = place(_RUNS.sub(rb"\1", shape))
        found[at] = found.get(at, 0.0) + n / len(words)
    distinct = int(10 * len(set(words)) / len(words))
    for name in (b"distinct %d" % distinct, b"size %d" % min(len(words), 1000).bit_length()):
        found[place(name)] = 1.0
    return found


def fit(rows: list[dict[int, float]], labels: np.ndarray, rounds: int = 400, rate: float = 2.0) -> np.ndarray:
    """Weights of a logistic scorer for soft labels, by gradient descent."""
    matrix = np.zeros((len(rows), FEATURES), np.float32)
    for i, row in enumerate(rows):
        matrix[i, list(row)] = list(row.values())
    used = np.flatnonzero(matrix.any(axis=0))
    matrix, weights = matrix[:, used], np.zeros(len(used))
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(matrix @ weights, -30, 30)))
        weights += rate * (matrix.T @ (labels - guess) / len(rows) - 1e-4 * weights)
    full = np.zeros(FEATURES)
    full[used] = weights
    return full


def quality_scorer(docs: DataFrame, text: str = "text", size: int = TRAINING_DOCUMENTS):
    """Fits on ``docs`` and returns a function from a text column to its quality (0 to 1).

    Without any documents the scorer gives 0.5 throughout.
    """
    def pattern(texts: pa.Array) -> pa.Array:
        return pa.array([list(votes(t.as_py())) for t in texts], pa.list_(pa.int32()))

    voted = docs.select(utf8(F.col(f"`{text}`")).alias("text")).withColumn(
        "votes", F.arrow_udf(pattern, "array<int>").asNondeterministic()("text"))
    table = voted.groupBy("votes").count().collect()
    weights = np.zeros(FEATURES)
    if table:
        patterns = np.array([row[0] for row in table])
        counts = np.array([row[1] for row in table], float)
        label = dict(zip(map(tuple, patterns.tolist()), estimate(patterns, counts)))

        def hashed(texts: pa.Array) -> pa.Array:
            return pa.array([list(features(t.as_py()).items()) for t in texts],
                            pa.map_(pa.int32(), pa.float64()))

        parts = 1 << 20
        share = max(1, int(parts * size / counts.sum()))
        sample = (docs.select(utf8(F.col(f"`{text}`")).alias("text"))
                  .filter(F.pmod(F.xxhash64("text"), F.lit(parts)) < share).distinct().limit(4 * size)
                  .select(F.arrow_udf(hashed, "map<int,double>")("text"),
                          F.arrow_udf(pattern, "array<int>")("text")).collect())
        if sample:
            weights = fit([row[0] for row in sample], np.array([label[tuple(row[1])] for row in sample]))

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([float(1 / (1 + np.exp(-sum(weights[i] * x for i, x in features(t.as_py()).items()))))
                         for t in texts], pa.float64())

    udf = F.arrow_udf(scores, "double").asNondeterministic()
    return lambda column: udf(utf8(column))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality and verdict for every document."""
    docs = documents(spark, root)
    return (docs.select("doc_id", quality_scorer(docs)("text").alias("quality"))
            .withColumn("kept", F.col("quality") >= THRESHOLD))


def keep_good_documents(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents scored below ``threshold``; columns unchanged."""
    quality = new_name(docs, "quality")
    scored = docs.withColumn(quality, quality_scorer(docs, text)(F.col(f"`{text}`")))
    return scored.filter(F.col(quality) >= threshold).select(*(f"`{c}`" for c in docs.columns))
