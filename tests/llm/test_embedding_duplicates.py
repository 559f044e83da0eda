"""Groups of near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tradelens.llm import embedding_duplicates
from tradelens.llm.embedding_duplicates import embedding_groups

ROW = "vec_id bigint, embedding array<float>, links int"


def all_pairs(vectors, threshold):
    """n_links and component_id of every row, by comparing all rows."""
    ids = [key for key, _ in vectors]
    good = [k for k, (_, v) in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    expected = {key: (0, key) for key in ids}
    for size in {len(vectors[k][1]) for k in good}:
        own = [k for k in good if len(vectors[k][1]) == size]
        matrix = np.array([vectors[k][1] for k in own], np.float32).astype(float)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        linked = matrix @ matrix.T >= threshold
        labels = np.array([ids[k] for k in own])
        for _ in own:
            labels = np.where(linked, labels, labels.max()).min(axis=1)
        for k, count, label in zip(own, linked.sum(axis=1) - 1, labels):
            expected[ids[k]] = (count, label)
    return expected


def found(spark, vectors, threshold):
    rows = embedding_groups(spark.createDataFrame([(*v, 0) for v in vectors], ROW), threshold)
    assert rows.columns == ["vec_id", "n_links", "component_id"]
    return {row.vec_id: (row.n_links, row.component_id) for row in rows.collect()}


@pytest.mark.parametrize("dimensions, threshold", [(48, 0.95), (7, 0.9), (2, 0.999)])
def test_links_and_groups_of_near_copies(spark, dimensions, threshold, monkeypatch):
    # Cells of several tiles, and visitors in several steps.
    monkeypatch.setattr(embedding_duplicates, "VECTORS_PER_TILE", 40)
    monkeypatch.setattr(embedding_duplicates, "_STEP", 16)
    random = np.random.default_rng(dimensions)
    middles = random.normal(size=(12, dimensions))
    spread = np.sqrt((1 - threshold) / 2)
    near = middles[random.integers(0, 12, 300)] * random.uniform(0.1, 9, (300, 1))
    near += random.normal(size=near.shape) * spread * np.linalg.norm(near, axis=1, keepdims=True) / np.sqrt(dimensions) * random.uniform(0.2, 1.6, (300, 1))
    everything = np.concatenate([near, random.normal(size=(150, dimensions))]).astype(np.float32)
    vectors = [(int(k), v.tolist()) for k, v in zip(random.permutation(450), everything)]
    expected = all_pairs(vectors, threshold)
    assert sum(count for count, _ in expected.values()) > 1000
    assert found(spark, vectors, threshold) == expected


def test_equal_vectors_and_vectors_without_direction(spark):
    one, two = [1.0, 2.0, 3.0], [2.0, 4.0, 6.0]
    odd = [None, [], [0.0, 0.0, 0.0], [1.0, None, 3.0], [1.0, float("nan"), 3.0], [1.0, float("inf"), 3.0]]
    vectors = [(k, v) for k, v in enumerate([*odd, one, one, one, two, [1.0, 2.0], [-1.0, -2.0, -3.0], [1e-30, 2e-30, 3e-30]])]
    result = found(spark, vectors, 0.95)
    assert [result[k] for k in range(len(odd))] == [(0, k) for k in range(len(odd))]
    assert [result[k] for k in (6, 7, 8, 9, 12)] == [(4, 6)] * 5
    assert result[10] == (0, 10) and result[11] == (0, 11)


def test_null_and_repeated_keys_and_an_empty_table(spark):
    vectors = spark.createDataFrame([(None, [1.0, 0.0], 0), (5, [1.0, 0.0], 0), (5, [1.0, 0.0], 0), (None, None, 0)], ROW)
    rows = sorted(map(tuple, embedding_groups(vectors).collect()), key=str)
    assert rows == [(5, 2, 5), (5, 2, 5), (None, 0, None), (None, 2, 5)]
    assert embedding_groups(vectors.limit(0)).count() == 0


def test_vectors_are_not_copied_for_their_comparisons(spark):
    random = np.random.default_rng(0)
    distinct = spark.createDataFrame(
        [(k, 1, v.tolist()) for k, v in enumerate(random.normal(size=(50, 8)))],
        "node bigint, copies bigint, vector array<double>",
    )
    tiles = embedding_duplicates.pack_tiles(distinct)
    links = embedding_duplicates.near_links(tiles, np.float64, 0.95)
    assert "Exchange" not in links._jdf.queryExecution().executedPlan().toString()
