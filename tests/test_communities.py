"""Communities of categories on made-up exports with planted groups."""

from __future__ import annotations

import random

from tests.conftest import lines
from tradelens.operators.communities import category_communities, communities_of_specialities


def test_planted_groups_are_found_again(spark):
    chosen = random.Random(8)
    feed = []
    for country in range(45):
        group = country % 3
        for category in range(18):
            own = category % 3 == group
            if chosen.random() < (0.7 if own else 0.3):
                price = chosen.randrange(500, 900) if own else chosen.randrange(1, 90)
                feed.append(f"C{country};2015;01;x;Export;{price};1;kg;1;k{category:02}")
    found = [sorted(tuple(row) for row in category_communities(lines(spark, feed)).collect()) for _ in range(2)]
    assert found[0] == [(f"k{k:02}", f"k{k % 3:02}", 6) for k in range(18)]
    assert found[0] == found[1]


def test_categories_without_common_exporters_stay_apart(spark):
    pairs = spark.createDataFrame([("A", "x"), ("B", "y"), ("B", "z")], "country string, category string")
    found = {tuple(row) for row in communities_of_specialities(pairs).collect()}
    assert found == {("x", "x", 1), ("y", "y", 2), ("z", "y", 2)}
    assert communities_of_specialities(pairs.where("false")).count() == 0
