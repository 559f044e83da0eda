"""The stored year summaries against one query over all remaining lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir, trade_table
from tradelens.plans import queries as catalog
from tradelens.plans import summaries


def lines(spark, *files):
    """Made-up lines: one row per (file, year, code, price)."""
    rows = [(file, 0, f"Land; {year};{code};text;Export;{price};1;kg;2;a", None) for file, year, code, price in files]
    return trade_table(spark, rows)


def report(spark, target):
    return {row[0]: tuple(row)[1:] for row in summaries.year_summary(spark, target).collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_equals_one_query_however_lines_are_split(spark, scratch_dir, tables):
    tables_dir = os.path.join(data_dir(), tables)
    table = catalog.trade_lines(spark, tables_dir)
    for part in range(3):  # a file's lines come in several deliveries
        delivery = table.where(F.pmod("byte_offset", F.lit(3)) == part)
        assert summaries.add_delivery(spark, delivery, scratch_dir, f"part {part}")
    found = summaries.year_summary(spark, scratch_dir)
    columns, expected = duckdb_rows(tables_dir, summaries.YEAR_SUMMARY_SQL)
    assert_same_rows(found.drop("approx_codes").collect(), found.columns[:-1], [r[:-1] for r in expected], columns[:-1])
    codes = {row[0]: row[-1] for row in expected}
    assert all(abs(row.approx_codes - codes[row.year]) <= 0.1 * codes[row.year] for row in found.collect())


def test_repeated_runs_withdrawals_and_new_deliveries(spark, scratch_dir):
    first = lines(spark, ("a", "2001", "1", "4"), ("a", "2001", "", "x"), ("b", "2001", "2", "6"), ("b", "2002", "2", "NaN"))
    for _ in range(2):
        assert summaries.add_delivery(spark, first, scratch_dir, "first")
    both = report(spark, scratch_dir)
    assert both == {"2001": (3, 2, 5.0, 4.0, 6.0, 2), "2002": (1, 0, None, None, None, 1)}
    assert summaries.withdraw_files(spark, lines(spark, ("b", "", "", ""), ("unknown", "", "", "")), scratch_dir, "gone")
    assert report(spark, scratch_dir) == {"2001": (2, 1, 4.0, 4.0, 4.0, 1)}
    assert summaries.add_delivery(spark, lines(spark, ("b", "2002", "3", "8")), scratch_dir, "again")
    assert report(spark, scratch_dir)["2002"] == (1, 1, 8.0, 8.0, 8.0, 1)


def test_only_new_lines_are_read(spark, scratch_dir):
    def gone(batches):
        raise AssertionError("these lines were counted before")
        yield

    old = lines(spark, ("a", "2001", "1", "4"))
    summaries.add_delivery(spark, old, scratch_dir, "old")
    summaries.add_delivery(spark, old.mapInPandas(gone, old.schema), scratch_dir, "old")
    assert report(spark, scratch_dir) == {"2001": (1, 1, 4.0, 4.0, 4.0, 1)}


def test_nothing_delivered(spark, scratch_dir):
    assert report(spark, scratch_dir) == {}
    summaries.add_delivery(spark, lines(spark, ("a", "2001", "1", "4")).limit(0), scratch_dir, "empty")
    assert report(spark, scratch_dir) == {}
