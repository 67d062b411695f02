"""Whitening of embedding vectors, fitted on distinct vectors with their counts.

Vectors are put on a whole-number grid first, so copies are equal to the last
bit.  Equal vectors are grouped, and each distinct one enters the covariance
once, weighted by its count (or by one).  The covariance is a sum of centred
matrix products, one per task, which are merged pairwise; no task or machine
sees all vectors.  Every distinct vector is whitened once, and a join hands
the result to its rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import new_name
from tidemark.session import store

GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
COMPONENTS = 32
# Grid values beyond this size cannot be told apart as doubles or kept as longs.
LARGEST_ON_GRID = float(1 << 62)
# A component's variance below this share of the largest is rounding error.
ROUNDING = 1e-13


def on_grid(vector: Column) -> Column:
    """Column expression: the vector as packed 64-bit grid values ``floor(64 c) + 1000000``.

    Null where the vector is null or holds an entry that is null, not finite
    or too large for the grid.
    """
    def pack(vectors: pa.Array) -> pa.Array:
        entries = vectors.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
        steps = np.floor(entries * GRID_STEPS)
        good = np.abs(steps) < LARGEST_ON_GRID
        raw = (np.where(good, steps, 0).astype("<i8") + GRID_ORIGIN).tobytes()
        bad_before = np.concatenate(([0], np.cumsum(~good)))
        ends = vectors.offsets.to_numpy()
        whole = bad_before[ends[1:]] == bad_before[ends[:-1]]
        return pa.array([raw[8 * a:8 * b] if w and v else None for a, b, w, v in
                         zip(ends[:-1], ends[1:], whole, vectors.is_valid().to_pylist())], pa.binary())

    return F.arrow_udf(pack, "binary")(vector.cast("array<double>"))


def _matrix(column: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


@dataclass
class Moments:
    """Weight, sums and centred products of a set of weighted vectors."""

    weight: int
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, weights: np.ndarray) -> Moments:
        weight, sums = int(weights.sum()), weights @ vectors
        centred = vectors - sums / weight
        return cls(weight, sums, (centred * weights[:, None]).T @ centred)

    def __add__(self, other: Moments) -> Moments:
        apart = self.sums / self.weight - other.sums / other.weight
        weight = self.weight + other.weight
        return Moments(weight, self.sums + other.sums, self.products + other.products
                       + np.outer(apart, apart) * (self.weight / weight * other.weight))

    @property
    def covariance(self) -> np.ndarray:
        return self.products / self.weight


def moments(vectors: DataFrame, vector: str, weight: str, dtype: str) -> Moments | None:
    """Moments of packed vectors; null for no rows.

    Every task sums up its rows.  The sums are merged in two steps, by about
    as many tasks as the square root of their number and then by one, each
    holding two matrices at a time.
    """
    schema = "weight long, sums binary, products binary"

    def packed(total: Moments | None) -> Iterator[pa.RecordBatch]:
        if total:
            yield pa.RecordBatch.from_pylist([{
                "weight": total.weight, "sums": total.sums.astype(dtype).tobytes(),
                "products": total.products.tobytes()}])

    def added(parts: Iterator[Moments]) -> Moments | None:
        total = None
        for part in parts:
            total = total + part if total else part
        return total

    def unpacked(weight: int, sums: bytes, products: bytes) -> Moments:
        each = np.frombuffer(sums, dtype)
        return Moments(weight, each, np.frombuffer(products).reshape(len(each), -1))

    def sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(added(Moments.of(_matrix(b[0], dtype), b[1].to_numpy())
                                for b in batches if b.num_rows))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(added(unpacked(**row) for b in batches for row in b.to_pylist()))

    parts = vectors.select(vector, weight).mapInArrow(sum_rows, schema)
    groups = math.isqrt(parts.rdd.getNumPartitions()) + 1
    total = parts.repartition(groups).mapInArrow(merge, schema).repartition(1).mapInArrow(merge, schema).first()
    return unpacked(**total.asDict()) if total else None


@dataclass
class Whitening:
    """Principal components of the grid values, by falling variance."""

    fit: Moments
    variances: np.ndarray
    directions: np.ndarray

    @classmethod
    def fitted(cls, fit: Moments, components: int) -> Whitening:
        variances, directions = np.linalg.eigh(fit.covariance)
        variances, directions = variances[::-1], directions[:, ::-1]
        real = np.flatnonzero(variances > max(variances[0], 0) * ROUNDING * len(variances))[:components]
        return cls(fit, variances[real], directions[:, real])

    @property
    def explained(self) -> list[float]:
        """Each component's share of the whole variance."""
        return (self.variances / np.trace(self.fit.covariance)).tolist()

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds to packed vectors their whitened form and their distance from the mean."""
        for batch in batches:
            if batch.num_rows:
                # Whole numbers: the count times the vector's distance from the mean.
                scaled = self.fit.weight * _matrix(batch[0], "<i8") - self.fit.sums
                white = (scaled / self.fit.weight) @ (self.directions / np.sqrt(self.variances))
                fits = np.square(scaled.astype(float)).sum(axis=1) < LARGEST_ON_GRID
                deviation = pa.array(np.square(scaled).sum(axis=1), mask=~fits)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([row.tobytes() for row in white], pa.binary()),
                     pa.array(list(white), pa.list_(pa.float64())), deviation],
                    ["grid", "copies", "packed", "whitened", "deviation"])


def whiten(frame: DataFrame, vector: str = "embedding", components: int = COMPONENTS,
           count_copies: bool = True, to: str = "white") -> DataFrame:
    """``frame`` with the struct ``to`` for each of its whitened vectors.

    Its fields: ``whitened`` (one value per component, by falling variance),
    ``deviation`` (sum of squared differences between n times the grid vector
    and the sums over all n vectors; null beyond 64 bits), ``n``,
    ``explained`` (each component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is
    from the identity at most).  Without ``count_copies`` every distinct
    vector weighs one in the fit.

    Rows go whose vector is null or holds a null or non-finite entry, or is
    shorter than the longest.  Components without variance are left out, so
    equal vectors alone give empty lists.  No vectors give no rows.
    """
    grid = new_name(frame, "grid")
    placed = frame.withColumn(grid, on_grid(F.col(f"`{vector}`"))).filter(F.col(grid).isNotNull())
    distinct = store(placed.groupBy(F.col(grid).alias("grid"))
                     .agg(F.count(F.lit(1)).alias("copies") if count_copies else F.lit(1).cast("long").alias("copies")),
                     "distinct-vectors")
    longest = distinct.agg(F.max(F.octet_length("grid"))).first()[0]
    if not longest:
        result = F.struct(F.array().cast("array<double>").alias("whitened"), F.lit(0).cast("long").alias("deviation"),
                          F.lit(0).cast("long").alias("n"), F.array().cast("array<double>").alias("explained"),
                          F.lit(0.0).alias("identity_error"))
        return frame.withColumn(to, result).limit(0)

    distinct = distinct.filter(F.octet_length("grid") == longest)
    model = Whitening.fitted(moments(distinct, "grid", "copies", "<i8"), components)
    white = store(distinct.select("grid", "copies").mapInArrow(
        model, "grid binary, copies long, packed binary, whitened array<double>, deviation long"), "white-vectors")
    error = 0.0
    if model.explained:
        check = moments(white, "packed", "copies", "<f8").covariance
        error = float(np.abs(check - np.eye(len(check))).max())
    result = F.struct("whitened", "deviation", F.lit(model.fit.weight).cast("long").alias("n"),
                      F.lit(model.explained).cast("array<double>").alias("explained"),
                      F.lit(error).alias("identity_error"))
    # A vector with very many rows makes one side of this join uneven; Spark's skew join splits it.
    found = white.select(F.col("grid").alias(grid), result.alias(to))
    kept = [f"`{name}`" for name in frame.columns if name.lower() != to.lower()]
    return placed.drop(to).join(found, grid).select(*kept, to)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """One row for each embedding and component: the whitened value and facts about the fit."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return (whiten(vectors).select("vec_id", "white.*", F.posexplode("white.whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
                    F.col("value").alias("whitened"), F.col("explained")[F.col("at")].alias("explained"),
                    "identity_error"))
