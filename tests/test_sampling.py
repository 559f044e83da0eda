"""Weighted samples: which rows are drawn, and what they say about totals."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import trade_table
from tradelens.operators.sampling import _drawn, weighted_trade_sample

LANDED = dt.datetime(2024, 3, 1)


def _feed(spark, count=3000):
    """Made-up lines whose prices differ a thousandfold, a third of them copies of one line."""
    chosen = random.Random(4)
    prices = [round(10 ** chosen.uniform(0, 3), 2) for _ in range(count)]
    prices[7] = 90_000.0
    rows = [
        ("a.csv", k, f"Peru; {2010 + k % 3} ;0101;Corn;Export; {price};5;kg;1;01_a", LANDED)
        for k, price in enumerate(prices)
    ]
    odd = ["Country;1;2;3;4;5;6;7;8;9", "", *(f"Peru;2010;1;x;Export;{p};5;kg;1;c" for p in ("", "-3", "0", "NaN", "Infinity"))]
    rows += [("b.csv", k, line, LANDED) for k, line in enumerate(odd)]
    return trade_table(spark, rows + [rows[7]] * (count // 2)).repartition(5).cache(), prices


def test_sample_holds_the_highest_priorities(spark):
    feed, prices = _feed(spark)
    positions = spark.range(len(prices)).select(F.lit("a.csv").alias("source_file"), F.col("id").alias("byte_offset"))
    drawn = {row[0]: row[1] for row in positions.select("byte_offset", _drawn(9)).collect()}
    order = sorted(range(len(prices)), key=lambda k: -prices[k] / drawn[k])
    threshold = prices[order[200]] / drawn[order[200]]
    rows = weighted_trade_sample(feed, 200, 9).collect()
    assert sorted(row["byte_offset"] for row in rows) == sorted(order[:200])
    for row in rows:
        assert row["price"] == prices[row["byte_offset"]]
        assert row["year"] == str(2010 + row["byte_offset"] % 3)
        assert row["estimate"] == pytest.approx(max(row["price"], threshold))


def test_totals_are_estimated_without_bias(spark):
    feed, prices = _feed(spark, 900)
    errors = []
    for seed in range(12):
        rows = weighted_trade_sample(feed, 150, seed).collect()
        threshold = min(row["estimate"] for row in rows)
        for year in range(3):
            total = sum(prices[year::3])
            error = sum(row["estimate"] for row in rows if row["year"] == str(2010 + year)) - total
            assert abs(error) <= 5 * (total * threshold) ** 0.5 + threshold
            errors.append(error / (total * threshold) ** 0.5)
    assert abs(sum(errors) / len(errors)) < 0.5


def test_small_tables_are_taken_whole(spark):
    feed, prices = _feed(spark, 30)
    rows = weighted_trade_sample(feed, 30).collect()
    assert sorted(row["estimate"] for row in rows) == sorted(prices)
    assert weighted_trade_sample(feed.where("false"), 30).count() == 0
