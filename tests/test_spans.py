"""Spans and places share exactly one node when the place lies in the span."""

from __future__ import annotations

from tradelens.operators.spans import place_nodes, span_nodes


def test_every_span_against_every_place(spark):
    levels = 4
    places = spark.range(1 << levels).withColumn("nodes", place_nodes("id", levels)).collect()
    spans = spark.range(17).crossJoin(spark.range(17).toDF("end"))
    found = spans.withColumn("nodes", span_nodes("id", "end", levels)).collect()
    assert len(found) == 17 * 17
    for first, end, nodes in found:
        assert len(nodes) <= 2 * levels
        for place, around in places:
            assert len(set(nodes) & set(around)) == (first <= place < end)


def test_a_span_without_a_bound_has_no_nodes(spark):
    row = spark.sql("SELECT 1L AS first, CAST(NULL AS BIGINT) AS end").select(span_nodes("first", "end", 4))
    assert row.first()[0] == []
