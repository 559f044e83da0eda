"""The eight classic report jobs on small hand-made feeds.

Every row below is invented for the tests. Expected lines were worked out
by hand from the jobs' rules: which rows each job keeps, how it trims and
parses, and how it prints.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tests.conftest import lines
from tradelens.operators import counts, measures
from tradelens.plans import reports


def _render(job: str, df, legacy: bool = False):
    if job == "count_country":
        return reports.render_counts(counts.country_transaction_count(df), "country")
    if job == "per_year":
        return reports.render_counts(counts.transactions_per_year(df), "year")
    if job == "per_category":
        return reports.render_counts(counts.transactions_per_category(df), "category")
    if job == "per_raw_category":
        return reports.render_counts(counts.transactions_per_raw_category(df), "category")
    if job == "avg_price":
        return reports.render_means(measures.average_price_per_year(df), "year", "avg_price")
    if job == "avg_amount":
        return reports.render_means(
            measures.average_export_amount_per_year(df), "year", "avg_amount"
        )
    if job == "price_range":
        return reports.price_range_text_report(
            measures.price_range_for_country_year(df, legacy_extremes=legacy)
        )
    if job == "extremes":
        return reports.price_extremes_text_report(
            measures.price_extremes_per_year_country(df, legacy_extremes=legacy)
        )
    raise KeyError(job)


def _lines(rendered):
    order = "line_no" if "line_no" in rendered.columns else "sort_key"
    return [r.line for r in rendered.orderBy(order).collect()]


CLEAN = [
    "Country;Year;F2;F3;Flow;Price;F6;F7;Amount;Category",
    "Brazil;2016;01;Sheep, live;Export;100;50;items;10;animals",
    "Brazil;2016;09;Coffee;Export;300;80;kg;30;coffee",
    "Brazil;2016;10;Wheat;Import;50;20;kg;5;cereals",
    "Brazil;2015;09;Coffee;Export;20000000;900;kg;7;coffee",
    "Brazil;2015;10;Wheat;Re-Export;40;10;kg;3;cereals",
    "Chile;2016;08;Grapes;Export;70.5;30;kg;2;fruit",
    "Chile;2016;10;Wheat;Import;10;5;kg;9;cereals",
    "Côte d'Ivoire;2015;09;Coffee;Export;25;5;kg;1;coffee",
]
CLEAN_EXPECTED = {
    "count_country": ["Brazil\t5"],
    "per_year": ["2015\t3", "2016\t5"],
    "per_category": ["animals\t1", "cereals\t3", "coffee\t3", "fruit\t1"],
    "per_raw_category": ["animals\t1", "cereals\t3", "coffee\t3", "fruit\t1"],
    "avg_price": ["2015\t1.000002E7", "2016\t150.0"],
    "avg_amount": ["2015\t7.0", "2016\t20.0"],
    "price_range": [
        "Transação mais cara em 2016 no Brasil\t300.0",
        "Transação mais barata em 2016 no Brasil\t50.0",
    ],
    "extremes": [
        "2015;Brazil\tMinPrice: 40.0 (Amount: 3), MaxPrice: 2.0E7 (Amount: 7)",
        "2015;Côte d'Ivoire\tMinPrice: 25.0 (Amount: 1), MaxPrice: 25.0 (Amount: 1)",
        "2016;Brazil\tMinPrice: 50.0 (Amount: 5), MaxPrice: 300.0 (Amount: 30)",
        "2016;Chile\tMinPrice: 10.0 (Amount: 9), MaxPrice: 70.5 (Amount: 2)",
    ],
}

# Dirty text, in order: header; lower-case header (a data row); a country
# starting with 'Country' (a header); upper case; padded fields; padded
# year; empty amount; empty price; empty category (nine fields); trailing
# ';;'; a quoted ';' (eleven fields); empty year with blank category; empty
# line; literal quotes with a non-numeric amount; a Java-style number with
# a zero-padded amount.
DIRTY = [
    "Country;Year;c;d;Flow;Price;w;u;Amount;Category",
    "country;year;c;d;flow;;w;u;amount;category",
    "Countryland;2016;c;d;Export;1;w;u;1;A",
    "BRAZIL;2016;c;d;Export;10;w;u;1;A",
    " Brazil\t;2016;c;d; Export ;20;w;u;2; A",
    "Brazil; 2016;c;d;Export;30;w;u;4;A",
    "Brazil;2016;c;d;Export;40;w;u;;B",
    "Brazil;2016;c;d;Export;;w;u;6;B",
    "Brazil;2016;c;d;Export;50;w;u;5;",
    "Brazil;2016;c;d;export;70;w;u;7;B;;",
    'Brazil;2016;c;"d;e";Export;80;w;u;8;A',
    "Brazil;;c;d;Export;90;w;u;9; ",
    "",
    '"Brazil";2016;c;d;Export;5;w;u;n/a;A',
    "Brazil;2016;c;d;Import; 1e2d ;w;u;007;B",
]
DIRTY_EXPECTED = {
    "count_country": ["Brazil\t7"],
    "per_year": ["2016\t8", "year\t1"],
    "per_category": ["A\t4", "B\t4", "category\t1"],
    "per_raw_category": [" \t1", " A\t1", "A\t3", "B\t4", "category\t1"],
    "avg_price": ["\t90.0", " 2016\t30.0", "2016\t55.0"],
    "avg_amount": ["\t9.0", "2016\t4.0"],
    "price_range": [
        "Transação mais cara em 2016 no Brasil\t100.0",
        "Transação mais barata em 2016 no Brasil\t10.0",
    ],
    "extremes": [
        '2016;"Brazil"\tMinPrice: 5.0 (Amount: n/a), MaxPrice: 5.0 (Amount: n/a)',
        "2016;BRAZIL\tMinPrice: 10.0 (Amount: 1), MaxPrice: 10.0 (Amount: 1)",
        "2016;Brazil\tMinPrice: 20.0 (Amount: 2), MaxPrice: 100.0 (Amount: 007)",
        ";Brazil\tMinPrice: 90.0 (Amount: 9), MaxPrice: 90.0 (Amount: 9)",
    ],
}

EXTREMES = [
    "Brazil;2016;c;d;Export;0;w;u;1;A",
    "Brazil;2016;c;d;Export;-5;w;u;2;A",
    "Brazil;2016;c;d;Export;NaN;w;u;3;A",
    "Chile;2016;c;d;Export;NaN;w;u;4;A",
    "Peru;2016;c;d;Export;Infinity;w;u;5;A",
    "Togo;2016;c;d;Export;7;w;u;9;A",
    "Togo;2016;c;d;Export;7;w;u;10;A",
]
EXTREMES_LEGACY_EXPECTED = {
    "avg_price": ["2016\tNaN"],
    "avg_amount": ["2016\t2.0"],
    "price_range": [
        "Transação mais cara em 2016 no Brasil\t4.9E-324",
        "Transação mais barata em 2016 no Brasil\t-5.0",
    ],
    "extremes": [
        "2016;Brazil\tMinPrice: -5.0 (Amount: 2), MaxPrice: 4.9E-324 (Amount: )",
        "2016;Chile\tMinPrice: 1.7976931348623157E308 (Amount: ), MaxPrice: 4.9E-324 (Amount: )",
        "2016;Peru\tMinPrice: 1.7976931348623157E308 (Amount: ), MaxPrice: Infinity (Amount: 5)",
        "2016;Togo\tMinPrice: 7.0 (Amount: 10), MaxPrice: 7.0 (Amount: 10)",
    ],
}


@pytest.mark.parametrize("job", sorted(CLEAN_EXPECTED))
def test_clean_feed(spark, job):
    assert _lines(_render(job, lines(spark, CLEAN))) == CLEAN_EXPECTED[job]


@pytest.mark.parametrize("job", sorted(DIRTY_EXPECTED))
def test_dirty_feed(spark, job):
    assert _lines(_render(job, lines(spark, DIRTY))) == DIRTY_EXPECTED[job]


@pytest.mark.parametrize("job", sorted(EXTREMES_LEGACY_EXPECTED))
def test_extremes_legacy(spark, job):
    got = _lines(_render(job, lines(spark, EXTREMES), legacy=True))
    assert got == EXTREMES_LEGACY_EXPECTED[job]


def test_extremes_true_values(spark):
    df = measures.price_extremes_per_year_country(lines(spark, EXTREMES))
    got = {r.country: r for r in df.collect()}
    assert (got["Brazil"].max_price, got["Brazil"].max_amount) == (0.0, "1")
    assert (got["Brazil"].min_price, got["Brazil"].min_amount) == (-5.0, "2")
    chile = got["Chile"]
    assert [chile.min_price, chile.min_amount, chile.max_price, chile.max_amount] == [None] * 4
    assert (got["Peru"].min_price, got["Peru"].min_amount) == (float("inf"), "5")
    rng = {r.extreme: r.price for r in measures.price_range_for_country_year(
        lines(spark, EXTREMES)).collect()}
    assert rng == {"MAX": 0.0, "MIN": -5.0}


def _fails(build):
    """The job fails, whether while rendering (line numbers are computed
    eagerly) or while collecting."""
    with pytest.raises((Py4JJavaError, PySparkException)):
        build().collect()


BAD_PRICE = ["Brazil;2016;c;d;Export;abc;w;u;1;A"]
BAD_AMOUNT = ["Brazil;2016;c;d;Export;1;w;u;1,5;A"]
FILTERED_FIRST = ["Chile;2016;c;d;Export;abc;w;u;;A", "Chile;2016;c;d;Export;;w;u;abc;A"]
SPARK_SPELLINGS = ["Brazil;2016;c;d;Export;inf;w;u;nan;A"]


def test_bad_price(spark):
    df = lines(spark, BAD_PRICE)
    assert _lines(_render("count_country", df)) == ["Brazil\t1"]
    assert _lines(_render("avg_price", df)) == []
    assert _lines(_render("avg_amount", df)) == ["2016\t1.0"]
    assert _lines(_render("price_range", df)) == []
    _fails(lambda: _render("extremes", df))


def test_bad_amount(spark):
    df = lines(spark, BAD_AMOUNT)
    assert _lines(_render("avg_price", df)) == ["2016\t1.0"]
    _fails(lambda: _render("avg_amount", df))
    assert _lines(_render("extremes", df)) == [
        "2016;Brazil\tMinPrice: 1.0 (Amount: 1,5), MaxPrice: 1.0 (Amount: 1,5)"
    ]


def test_bad_but_filtered_first(spark):
    df = lines(spark, FILTERED_FIRST)
    assert _lines(_render("count_country", df)) == []
    assert _lines(_render("per_year", df)) == ["2016\t2"]
    assert _lines(_render("avg_amount", df)) == []
    assert _lines(_render("extremes", df)) == []


def test_engine_only_spellings_are_not_numbers(spark):
    df = lines(spark, SPARK_SPELLINGS)
    assert _lines(_render("avg_price", df)) == []
    _fails(lambda: _render("avg_amount", df))
    assert _lines(_render("price_range", df)) == []
    _fails(lambda: _render("extremes", df))


@pytest.mark.parametrize("job", sorted(CLEAN_EXPECTED))
def test_header_only(spark, job):
    df = lines(spark, ["Country;Year;c;d;Flow;Price;w;u;Amount;Category"])
    assert _lines(_render(job, df)) == []
