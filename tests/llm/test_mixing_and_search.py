"""Source mixing and nearest neighbours against plain computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import words
from tradelens.llm import nearest
from tradelens.llm.mixing import count_words, mix_sources, mixed_documents, source_targets
from tradelens.llm.nearest import build_index, nearest_neighbours


def shared_out(sizes, weights=(1, 2, 3), most=3):
    """Targets by reassigning what is over, round by round."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[name] for name in capped)
        open_weight = sum(weight[name] for name in names if name not in capped)
        targets = {
            name: most * sizes[name] if name in capped else left * weight[name] / open_weight
            for name in names
        }
        over = {name for name in names if targets[name] > most * sizes[name] and name not in capped}
        if not over:
            return targets
        capped |= over


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 10, "b": 1, "c": 1000, None: 5, "d": 0}, {"a": 7}, {"a": 0, "b": 0},
        {"a": 100, "b": 100, "c": 100, "d": 100}, {"ß": 500, "Z": 3, "a": 40, "\U0001f600": 90},
    ],
)
def test_targets_share_out_all_words(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {row["source"]: row["target"] for row in source_targets(table).collect()}
    assert found == pytest.approx(shared_out(sizes))


def test_sources_take_exactly_their_budget(spark):
    rows = [(k, "big" if k % 3 else f"s{k % 7}", k % 50) for k in range(20_000)]
    rows += [(20_000, None, 9), (20_001, "s0", 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    found = mix_sources(table.repartition(5)).select("*", "mix.*").collect()
    assert len(found) == len(rows)
    again = mix_sources(table.repartition(3)).select("*", "mix.*").collect()
    assert {r["doc_id"]: r["taken"] for r in found} == {r["doc_id"]: r["taken"] for r in again}
    taken, targets = {}, {}
    for row in found:
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[row["source"]] = taken.get(row["source"], 0) + row["taken"]
        targets[row["source"]] = row["target"]
    assert all(abs(taken[name] - target) <= 0.5 for name, target in targets.items())


def test_mixed_documents_repeat_and_cut_texts(documents):
    docs = documents(
        [words(40, k) for k in range(30)] + ["  a  b\nc d ", None, ""],
        ["big"] * 30 + ["small"] * 3,
    )
    mixed = mixed_documents(docs, weights=(1,)).withColumn("words", count_words(F.col("text")))
    assert mixed.columns == [*docs.columns, "words"]
    rows = mixed.collect()
    small = [row for row in rows if row["source"] == "small"]
    assert [row["text"] for row in small] == ["  a  b\nc d "] * 3
    # The whole corpus has 1204 words, of which the small source can give 12.
    assert sum(row["words"] for row in rows) == 1204
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    assert all(texts[row["doc_id"]].startswith(row["text"]) for row in rows)
    assert mixed_documents(documents([])).count() == 0


def test_word_counts(spark):
    table = spark.createDataFrame([(t,) for t in (None, "", " a b\tc\x0b", "x")], "t string")
    assert [row[0] for row in table.select(count_words(F.col("t"))).collect()] == [0, 0, 2, 1]


VECTORS = "vec_id bigint, embedding array<float>, label int"


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(3000, 24)).astype(np.float32)
    vectors[1000:2000] = vectors[17]  # many equal vectors: ties go to smaller ids
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [math.nan] + [1.0] * 23, [math.inf] * 24, [None] + [1.0] * 23]
    rows += [(9000 + 20 * k, v, 0) for k, v in enumerate(odd)]
    index = build_index(spark.createDataFrame(rows, VECTORS).repartition(4))
    found = {}
    for row in nearest_neighbours(index, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["id"], row["score"]))
    assert sorted(found) == list(range(0, 3000, 20))
    exact, right = vectors.astype(np.float64), 0
    for query, neighbours in found.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort([np.arange(3000), -np.round(scores, 9)])[:20]
        right += len(set(best) & {k for k, _ in neighbours})
        assert len(neighbours) == 20
        assert [s for _, s in neighbours] == pytest.approx([scores[k] for k, _ in neighbours])
    assert right >= 0.98 * 20 * len(found)
    assert [k for k, _ in found[1000]] == [17, *range(1001, 1020)]


def test_repeated_and_missing_ids(spark):
    rows = [(k % 30, [float(k % 30), 1.0], 0) for k in range(90)] + [(None, [99.0, 1.0], 0), (3, [500.0, 1.0], 0)]
    found = nearest_neighbours(build_index(spark.createDataFrame(rows, VECTORS).repartition(5)), F.col("id") == 0, 4)
    assert [tuple(row) for row in found.orderBy("rank").collect()] == [(0, k + 1, 1 + k, 1.0) for k in range(4)]


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.5, 1.0], 0), (2, [1.0], 0)], VECTORS)
    found = nearest_neighbours(build_index(few), F.col("id") == 0).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 0.5)]
    none = build_index(spark.createDataFrame([], VECTORS))
    assert nearest_neighbours(none, F.col("id") == 0).count() == 0


@pytest.mark.parametrize("certainty", [2.0, 1e9])
def test_few_pairs_are_scored_one_by_one(monkeypatch, certainty):
    monkeypatch.setattr(nearest, "CERTAINTY", certainty)
    # Small whole numbers have many equal scores; some vectors are repeated and one is very long.
    vectors = np.random.default_rng(5).integers(-2, 3, (3000, 16)).astype(float)
    vectors[:, 0] = 3
    vectors[7], vectors[100:110] = vectors[7] * 1e6, vectors[99]
    ids, scored = np.arange(3000), []

    class Counted(nearest._Search):
        def _scores(self, query, other, vectors):
            scored.append(np.broadcast(query, other).size)
            return super()._scores(query, other, vectors)

    search = Counted(ids[:300], vectors[:300], 5)
    for part in (slice(0, 4), slice(4, 1500), slice(1500, 3000)):
        search.compare(ids[part], vectors[part], *nearest.encode(vectors[part]))
    assert sum(scored) < 300 * 3000 / 20
    if certainty > 2:  # nothing is missed
        scores = vectors[:300] @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :5]
        assert search.batch().column("id").to_numpy().reshape(300, 5).tolist() == best.tolist()
