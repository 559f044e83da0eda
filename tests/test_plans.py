"""Plan shapes and laws of the classic reports.

Each report reads its input once, shuffles once (partial aggregation before
the exchange) and runs no Python; the three-report job equals the three
single reports; repartitioning the input changes nothing.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tradelens.operators import counts, measures, records
from tradelens.plans import queries as catalog

REPORTS = {
    "country_count": counts.country_transaction_count,
    "per_year": counts.transactions_per_year,
    "per_category": counts.transactions_per_category,
    "per_raw_category": counts.transactions_per_raw_category,
    "average_price": measures.average_price_per_year,
    "average_amount": measures.average_export_amount_per_year,
    "price_range": measures.price_range_for_country_year,
    "extremes": measures.price_extremes_per_year_country,
    "three_reports": counts.three_count_reports,
}


def _lines(spark):
    return catalog.trade_lines(spark, os.path.join(data_dir(), "sf0.001")).select("value")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_one_scan_one_shuffle_no_python(spark, name):
    plan = _plan(REPORTS[name](_lines(spark)))
    assert plan.count("FileScan parquet") == 1, plan
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "Partial" in plan or "partial_" in plan, plan
    assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_three_reports_equal_single_reports(spark):
    lines = _lines(spark)
    three = {
        (r.report, r.key): r.transactions for r in counts.three_count_reports(lines).collect()
    }
    singles = {("country", r.country): r.transactions
               for r in counts.country_transaction_count(lines).collect()}
    singles.update({("year", r.year): r.transactions
                    for r in counts.transactions_per_year(lines).collect()})
    singles.update({("category", r.category): r.transactions
                    for r in counts.transactions_per_category(lines).collect()})
    assert three == singles


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_repartitioning_changes_nothing(spark, name):
    lines = _lines(spark)
    a = REPORTS[name](lines)
    b = REPORTS[name](lines.repartition(7))
    assert_same_rows(a.collect(), a.columns, b.collect(), b.columns, rel=1e-12)


def test_conditions_on_the_key_do_not_split_lines_again(spark):
    table = catalog.trade_lines(spark, os.path.join(data_dir(), "sf0.001"))
    plan = _plan(records.keyed_versions(table))
    # Once for the line's width and once for its fields.
    assert plan.split("FileScan")[0].count("split(") == 2, plan


def test_history_shuffles_no_second_copy_of_its_texts(spark):
    table = catalog.trade_lines(spark, os.path.join(data_dir(), "sf0.001"))
    plan = _plan(records.trade_record_history(table))
    by_record = plan.split("Exchange hashpartitioning")[1]
    assert "struct(price" not in by_record, plan
