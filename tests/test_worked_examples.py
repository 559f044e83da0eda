"""Reports over one small made-up feed, with every expected row worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import lines, trade_table
from tradelens.operators import analytics, counts, measures, records

FEED = [
    "Country or Area;Year;Comm_code;Commodity;Flow;Price;Weight;Quantity_name;Amount;Category",
    "Chile;2015;0101;wine;Export;100;1;l;10;drinks",
    " Chile ;2015;0101;wine;Export;300;1;l;20;drinks",
    "Chile;2016;0102;corn;Import;50;1;kg;n/a;food",
    "Peru;2015;0102;corn;Export;200;1;kg;5;food",
    "Peru;2015;0101;wine;Import;40;1;l;4;food",
    "Peru;2015;0102;corn;Export;NaN;1;kg;;food",
    "Peru;;0102;corn;Export;7;1;kg;1;food",
    "Peru;2015;0102;corn;Export;7;1;kg;1;",
    "",
]


@pytest.fixture(scope="module")
def feed(spark):
    return lines(spark, FEED)


def rows(df, *columns):
    return {tuple(row[c] for c in columns) for row in df.collect()}


def test_average_price_per_country_year(feed):
    got = rows(measures.average_price_per_country_year(feed), "country", "year", "avg_price")
    assert ("Chile", "2015", 200.0) in got and ("Chile", "2016", 50.0) in got


def test_price_range_per_country_year(feed):
    got = rows(measures.price_range_per_country_year(feed), "country", "year", "min_price", "max_price")
    assert {("Chile", "2015", 100.0, 300.0), ("Peru", "2015", 40.0, 200.0)} <= got


def test_counts_per_country_year_and_category(feed):
    got = rows(counts.three_count_reports_all_countries(feed), "report", "key", "transactions")
    assert got == {
        ("country", "Chile", 3), ("country", "Peru", 4), ("year", "2015", 5), ("year", "2016", 1),
        ("category", "drinks", 2), ("category", "food", 5),
    }


def test_conflicting_categories(feed):
    got = rows(counts.commodity_category_conflicts(feed), "comm_code", "category", "transactions")
    assert got == {("0101", "drinks", 2), ("0101", "food", 1)}


def test_comparative_advantage(feed):
    got = {
        (r.country, r.category): (r.export_value, r.advantage)
        for r in analytics.revealed_comparative_advantage(feed).collect()
    }
    # Chile exports 400 of drinks, Peru 207 of food, 607 together.
    assert got[("Chile", "drinks")] == pytest.approx((400.0, 1 / (400 / 607)))
    assert got[("Peru", "food")] == pytest.approx((207.0, 1 / (207 / 607)))
    assert len(got) == 2


def test_fields_rejects_and_measures(spark):
    day = dt.datetime(2024, 1, 1)
    table = trade_table(spark, [("f", k, value, day) for k, value in enumerate(FEED)])
    split = records.split_trade_fields(table)
    assert split.count() == 7
    assert split.where("byte_offset = 2").first()["country"] == " Chile "
    got = rows(records.rejected_line_quarantine(table), "byte_offset", "reason", "fields")
    assert got == {(0, "header", None), (8, "width", 9), (9, "empty", 0)}
    got = rows(records.parse_trade_measures(table), "byte_offset", "price", "amount_status")
    assert {(1, 100.0, "ok"), (3, 50.0, "invalid"), (7, 7.0, "ok")} <= got


def test_versions_need_a_whole_key(spark):
    day = dt.datetime(2024, 1, 1)
    values = [
        " Chile ;2016;0101;x;Export; 5;1;kg;; c", " ;2016;0101;x;Export;5;1;kg;1;c", "Chile;;0101;x;Export;5;1;kg;1;c",
        "Chile;2016;\t;x;Export;5;1;kg;1;c", "Chile;2016;0101;x;;5;1;kg;1;c", "Chile;2016;0101", "", None,
    ]
    table = trade_table(spark, [(None, k, value, day) for k, value in enumerate(values)])
    assert [tuple(row) for row in records.keyed_versions(table).collect()] == [
        ("Chile", "2016", "0101", "Export", "5", "", "c", None, 0, day)
    ]


def test_history_of_a_revised_record(spark):
    days = [dt.datetime(2024, 1, d) for d in range(1, 6)]

    def version(price):
        return f"Chile;2016;0101;x;Export;{price};1;kg;1;c"

    feed = [
        ("b", 0, version(5), days[1]), ("a", 0, version(5), days[0]), ("c", 0, version(6), days[2]),
        ("d", 0, version(8), days[3]), ("d", 9, version(5), days[3]), ("d", 9, version(5), days[3]),
    ]
    got = records.trade_record_history(trade_table(spark, feed)).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.price) for r in got] == [
        (1, days[0], days[2], "5"), (2, days[2], days[3], "6"), (3, days[3], None, "5"),
    ]


def test_history_notices_each_text(spark):
    said = ["5;1;kg;1;c", "5;1;kg;1;c", "5;1;kg;2;c", "5;1;kg;;c", "5;2;t;;c", "5;1;kg;; ", ";1;kg;; "]
    feed = [
        ("a", k, f"Chile;2016;0101;x;Export;{text}", dt.datetime(2024, 1, 1 + k)) for k, text in enumerate(said)
    ]
    got = records.trade_record_history(trade_table(spark, feed)).orderBy("version").collect()
    assert [(r.valid_from.day, r.price, r.amount, r.category) for r in got] == [
        (1, "5", "1", "c"), (3, "5", "2", "c"), (4, "5", "", "c"), (6, "5", "", ""), (7, "", "", ""),
    ]


WORKED = [
    (measures.average_amount_per_country_year_flow, {
        ("Chile", "2015", "Export", 15.0, 2, 0), ("Chile", "2016", "Import", None, 0, 1),
        ("Peru", "2015", "Export", 5.0, 1, 1), ("Peru", "2015", "Import", 4.0, 1, 0),
        ("Peru", "", "Export", 1.0, 1, 0),
    }),
    (counts.flow_counts_per_country_year, {
        ("Chile", "2015", 2, 0, 0, 0, 0, 2), ("Chile", "2016", 0, 1, 0, 0, 0, 1),
        ("Peru", "2015", 2, 1, 0, 0, 0, 3),
    }),
    (counts.distinct_commodities_per_country, {("Chile", 2, 2, 3), ("Peru", 2, 1, 4)}),
    (measures.country_year_summary, {
        ("Chile", "2015", 2, 2, 200.0, 100.0, 300.0, 30.0), ("Chile", "2016", 1, 1, 50.0, 50.0, 50.0, None),
        ("Peru", "2015", 3, 2, 120.0, 40.0, 200.0, 9.0),
    }),
    (analytics.trade_balance_per_country_year, {
        ("Chile", "2015", 400.0, 0.0, 400.0), ("Chile", "2016", 0.0, 50.0, -50.0),
        ("Peru", "2015", 200.0, 40.0, 160.0),
    }),
    (analytics.country_export_rank_per_year, {("2015", "Chile", 400.0, 1), ("2015", "Peru", 200.0, 2)}),
    (analytics.top_categories_per_country, {
        ("Chile", 1, "drinks", 2), ("Chile", 2, "food", 1), ("Peru", 1, "food", 4),
    }),
    (analytics.category_share_per_country, {
        ("Chile", "drinks", 2, 2 / 3), ("Chile", "food", 1, 1 / 3), ("Peru", "food", 4, 1.0),
    }),
    (analytics.unit_value_per_commodity_year, {
        ("0101", "2015", 440.0, 34.0, 440 / 34, 3), ("0102", "2015", 200.0, 5.0, 40.0, 1),
    }),
    (analytics.country_year_flow_cube, {
        ("Chile", "2015", "Export", 0, 2, 400.0), ("Chile", "2016", "Import", 0, 1, 50.0),
        ("Peru", "2015", "Export", 0, 2, 200.0), ("Peru", "2015", "Import", 0, 1, 40.0),
        ("Chile", "2015", None, 1, 2, 400.0), ("Chile", "2016", None, 1, 1, 50.0),
        ("Peru", "2015", None, 1, 3, 240.0),
        ("Chile", None, "Export", 2, 2, 400.0), ("Chile", None, "Import", 2, 1, 50.0),
        ("Peru", None, "Export", 2, 2, 200.0), ("Peru", None, "Import", 2, 1, 40.0),
        ("Chile", None, None, 3, 3, 450.0), ("Peru", None, None, 3, 3, 240.0),
        (None, "2015", "Export", 4, 4, 600.0), (None, "2015", "Import", 4, 1, 40.0),
        (None, "2016", "Import", 4, 1, 50.0),
        (None, "2015", None, 5, 5, 640.0), (None, "2016", None, 5, 1, 50.0),
        (None, None, "Export", 6, 4, 600.0), (None, None, "Import", 6, 2, 90.0),
        (None, None, None, 7, 6, 690.0),
    }),
]


@pytest.mark.parametrize("report, expected", WORKED, ids=[report.__name__ for report, _ in WORKED])
def test_reports_worked_out_by_hand(feed, report, expected):
    found = report(feed).collect()
    assert len(found) == len(expected)
    assert {tuple(row) for row in found} == expected


def test_outliers_among_unit_values(spark):
    day = dt.datetime(2024, 1, 1)
    # Unit values 1, 2, 2, 3 and 40 with median 2; the other commodity has only four rows.
    priced = [("01", 10, 10), ("01", 4, 2), ("01", 2, 1), ("01", 9, 3), ("01", 80, 2)]
    priced += [("02", 1, 1), ("02", 1, 1), ("02", 1, 1), ("02", 99, 1), ("02", "NaN", 1), ("02", 5, 0)]
    feed = [
        ("f", k, f"Chile;2015;{code};x;Export;{price};1;kg;{amount};c", day)
        for k, (code, price, amount) in enumerate(priced)
    ]
    found = analytics.unit_value_outliers(trade_table(spark, feed)).collect()
    assert [tuple(row) for row in found] == [("f", 4, "01", "2015", 40.0, 2.0, 20.0)]
