"""Coverage gaps and chain-linked indexes on a small invented feed."""

from __future__ import annotations

import math

from tests.conftest import lines
from tradelens.operators import analytics

FEED = [
    "Peru;2010;0101;x;Export;100;1;kg;10;01_a",
    "Peru;2011;0101;x;Export;300;1;kg;10;01_a",
    "Peru;2013;0101;x;Export;50;1;kg;10;01_a",
    "Peru;2014;0101;x;Export;80;1;kg;10;01_a",
    "Peru; 2014 ;0101;x;Export;20;1;kg;10;01_a",
    "Peru;14;0101;x;Export;20;1;kg;10;01_a",  # not four digits: ignored
    "Chile;2012;0101;x;Export;5;1;kg;1;01_a",
]


def test_coverage_reports_missing_years(spark):
    got = {r.country: tuple(r)[1:] for r in analytics.country_year_coverage(lines(spark, FEED)).collect()}
    assert got["Peru"] == (2010, 2014, 4, [2012])
    assert got["Chile"] == (2012, 2012, 1, [])


def test_chained_index_restarts_after_a_gap(spark):
    feed = FEED + [
        "Peru;2010;0202;y;Export;40;1;kg;4;02_b",
        "Peru;2012;0202;y;Export;90;1;kg;3;02_b",  # 2011 missing: the chain restarts
    ]
    got = {
        (r.category, r.year): (r.unit_value, r["index"])
        for r in analytics.chained_unit_value_index(lines(spark, feed)).collect()
    }
    # 01_a unit values: 2010 10, 2011 30, 2012 5 (Chile), 2013 5, 2014 5 (100 over 20 units).
    expected = {2010: 100.0, 2011: 300.0, 2012: 50.0, 2013: 50.0, 2014: 50.0}
    for year, index in expected.items():
        assert math.isclose(got[("01_a", year)][1], index), year
    assert got[("02_b", 2010)] == (10.0, 100.0)
    assert got[("02_b", 2012)] == (30.0, 100.0)


def test_year_over_year_needs_the_previous_calendar_year(spark):
    feed = [
        "Peru;2010;1;x;Export;100;1;kg;1;a",
        "Peru;2011;1;x;Export;150;1;kg;1;a",
        "Peru;2013;1;x;Export;60;1;kg;1;a",
        "Peru;2014;1;x;Export;0;1;kg;1;a",
        "Peru;2015;1;x;Export;5;1;kg;1;a",
        "Peru;2015;1;x;Import;999;1;kg;1;a",  # imports never count
    ]
    got = {r.year: (r.export_value, r.prev_value, r.change)
           for r in analytics.year_over_year_export_change(lines(spark, feed)).collect()}
    assert got[2010] == (100.0, None, None)
    assert got[2011] == (150.0, 100.0, 0.5)
    assert got[2013] == (60.0, None, None)  # 2012 has no exports
    assert got[2014] == (0.0, 60.0, -1.0)
    assert got[2015] == (5.0, 0.0, None)  # no change from zero
    running = {r.year: r.cumulative_value
               for r in analytics.cumulative_exports_per_country(lines(spark, feed)).collect()}
    assert running == {2010: 100.0, 2011: 250.0, 2013: 310.0, 2014: 310.0, 2015: 315.0}


def test_fitness_and_complexity_of_three_countries(spark):
    made = ("Peru", "Chile", "Cuba")
    price = {("Peru", "a"): 10, ("Peru", "b"): 30, ("Peru", "c"): 60,
             ("Chile", "a"): 40, ("Chile", "b"): 60, ("Cuba", "a"): 100}
    feed = [f"{c};2010;1;x;Export;{p};1;kg;1;{k}" for (c, k), p in price.items()]
    total = sum(price.values())

    def share(k):
        return sum(p for (_, j), p in price.items() if j == k) / total

    linked = {(c, k) for (c, k), p in price.items() if p / 100 >= share(k)}
    fitness, complexity = dict.fromkeys(made, 1.0), dict.fromkeys("abc", 1.0)
    for _ in range(5):
        f = {c: sum(complexity[k] for d, k in linked if d == c) for c in made}
        q = {k: 1 / sum(1 / fitness[c] for c, j in linked if j == k) for k in "abc"}
        fitness = {c: 3 * v / sum(f.values()) for c, v in f.items()}
        complexity = {k: 3 * v / sum(q.values()) for k, v in q.items()}
    got = analytics.export_fitness_and_complexity(lines(spark, feed), rounds=5).collect()
    scores = {(r.kind, r.name): r.score for r in got}
    assert len(scores) == len(got) == 6
    for kind, expected in (("country", fitness), ("category", complexity)):
        for name, score in expected.items():
            assert math.isclose(scores[kind, name], score, rel_tol=1e-9)
    assert sum(r.links for r in got) == 2 * len(linked)
