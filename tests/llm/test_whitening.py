"""Whitening against numpy on all rows at once; the vectors are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tidemark.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, grid string, copies int"


def vectors():
    draw = np.random.default_rng(13)
    rows = (draw.normal(size=(150, 6)) * [9, 5, 3, 2, 1, 0]).astype("f4").tolist()
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [3e38] * 6]
    return [*enumerate(rows + odd + [rows[0]] * 100), (None, rows[1])]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame([(i, v, "g", 5) for i, v in vectors()], SCHEMA).repartition(5)


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitened_values_equal_those_of_numpy(frame, count_copies):
    kept = [(i, np.floor(64 * np.array(v, float)).astype(int) + 1_000_000) for i, v in vectors()
            if v and len(v) == 6 and None not in v and np.abs(v).max() < 1e30]
    grid = np.array([x for _, x in kept])
    fit = grid if count_copies else np.unique(grid, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[:0:-1], directions[:, :0:-1]     # the last dimension is constant
    white = (grid - fit.mean(axis=0)) @ directions / np.sqrt(values)
    deviation = ((len(fit) * grid - fit.sum(axis=0)) ** 2).sum(axis=1)

    rows = whiten(frame, components=4, count_copies=count_copies).collect()
    assert Counter((r.vec_id, r.white.deviation, r.grid, r.copies) for r in rows) == Counter(
        (i, int(d), "g", 5) for (i, _), d in zip(kept, deviation))
    expected = {i: w for (i, _), w in zip(kept, white)}
    signs = np.sign([a * b for a, b in zip(rows[0].white.whitened, expected[rows[0].vec_id])])
    for row in rows:
        assert np.allclose(row.white.whitened * signs, expected[row.vec_id][:4], atol=1e-9)
        assert np.allclose(row.white.explained, values[:4] / np.trace(np.cov(fit.T, bias=True)))
        assert row.white.n == len(fit) and row.white.identity_error < 1e-9


def test_table_query_gives_a_row_for_each_component(spark, frame, tmp_path):
    frame.write.parquet(f"{tmp_path}/all/embeddings.parquet")
    rows = whitened_embeddings(spark, f"{tmp_path}/all").collect()
    assert Counter(r.component for r in rows) == {component: 251 for component in range(1, 6)}


def test_no_vectors_and_equal_vectors_give_no_components(spark, frame, tmp_path):
    for name, some in {"none": frame.limit(0), "null": frame.filter("embedding is null"),
                       "empty": frame.filter("size(embedding) = 0"), "equal": frame.filter("vec_id >= 157")}.items():
        some.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitened_embeddings(spark, f"{tmp_path}/{name}").count() == 0
