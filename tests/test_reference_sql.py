"""Each query against its reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir
from tradelens.operators import analytics, counts, measures, records, requests, similarity, sketches, vintages
from tradelens.plans import queries as catalog

PAIRS = {
    "country_transaction_count": counts.COUNTRY_TRANSACTION_COUNT_SQL,
    "transactions_per_year": counts.TRANSACTIONS_PER_YEAR_SQL,
    "transactions_per_category": counts.TRANSACTIONS_PER_CATEGORY_SQL,
    "transactions_per_country": counts.TRANSACTIONS_PER_COUNTRY_SQL,
    "transactions_per_raw_category": counts.TRANSACTIONS_PER_RAW_CATEGORY_SQL,
    "flow_counts_per_country_year": counts.FLOW_COUNTS_PER_COUNTRY_YEAR_SQL,
    "three_count_reports": counts.THREE_COUNT_REPORTS_SQL,
    "three_count_reports_all_countries": counts.THREE_COUNT_REPORTS_ALL_COUNTRIES_SQL,
    "distinct_commodities_per_country": counts.DISTINCT_COMMODITIES_PER_COUNTRY_SQL,
    "commodity_category_conflicts": counts.COMMODITY_CATEGORY_CONFLICTS_SQL,
    "average_price_per_year": measures.AVERAGE_PRICE_PER_YEAR_SQL,
    "average_export_amount_per_year": measures.AVERAGE_EXPORT_AMOUNT_PER_YEAR_SQL,
    "price_range_for_country_year": measures.PRICE_RANGE_FOR_COUNTRY_YEAR_SQL,
    "price_extremes_per_year_country": measures.PRICE_EXTREMES_PER_YEAR_COUNTRY_SQL,
    "price_extremes_legacy": measures.PRICE_EXTREMES_LEGACY_SQL,
    "average_price_per_country_year": measures.AVERAGE_PRICE_PER_COUNTRY_YEAR_SQL,
    "average_amount_per_country_year_flow": measures.AVERAGE_AMOUNT_PER_COUNTRY_YEAR_FLOW_SQL,
    "price_range_per_country_year": measures.PRICE_RANGE_PER_COUNTRY_YEAR_SQL,
    "country_year_summary": measures.COUNTRY_YEAR_SUMMARY_SQL,
    "trade_balance_per_country_year": analytics.TRADE_BALANCE_PER_COUNTRY_YEAR_SQL,
    "year_over_year_export_change": analytics.YEAR_OVER_YEAR_EXPORT_CHANGE_SQL,
    "cumulative_exports_per_country": analytics.CUMULATIVE_EXPORTS_PER_COUNTRY_SQL,
    "country_export_rank_per_year": analytics.COUNTRY_EXPORT_RANK_PER_YEAR_SQL,
    "top_categories_per_country": analytics.TOP_CATEGORIES_PER_COUNTRY_SQL,
    "category_share_per_country": analytics.CATEGORY_SHARE_PER_COUNTRY_SQL,
    "unit_value_per_commodity_year": analytics.UNIT_VALUE_PER_COMMODITY_YEAR_SQL,
    "unit_value_outliers": analytics.UNIT_VALUE_OUTLIERS_SQL,
    "median_price_per_country_year": analytics.MEDIAN_PRICE_PER_COUNTRY_YEAR_SQL,
    "chained_unit_value_index": analytics.CHAINED_UNIT_VALUE_INDEX_SQL,
    "country_year_coverage": analytics.COUNTRY_YEAR_COVERAGE_SQL,
    "price_histogram_per_category": analytics.PRICE_HISTOGRAM_PER_CATEGORY_SQL,
    "country_year_flow_cube": analytics.COUNTRY_YEAR_FLOW_CUBE_SQL,
    "split_trade_fields": records.SPLIT_TRADE_FIELDS_SQL,
    "rejected_line_quarantine": records.REJECTED_LINE_QUARANTINE_SQL,
    "parse_trade_measures": records.PARSE_TRADE_MEASURES_SQL,
    "duplicate_trade_lines": records.DUPLICATE_TRADE_LINES_SQL,
    "latest_trade_records": records.LATEST_TRADE_RECORDS_SQL,
    "trade_record_history": records.TRADE_RECORD_HISTORY_SQL,
    "revealed_comparative_advantage": analytics.REVEALED_COMPARATIVE_ADVANTAGE_SQL,
    "file_quality_report": records.FILE_QUALITY_REPORT_SQL,
    "top_priced_rows_per_year": records.TOP_PRICED_ROWS_PER_YEAR_SQL,
    "category_heavy_hitters": sketches.CATEGORY_HEAVY_HITTERS_SQL,
    "request_transaction_counts": requests.REQUEST_TRANSACTION_COUNTS_SQL,
    "request_price_ranges": requests.REQUEST_PRICE_RANGES_SQL,
    "request_average_prices": requests.REQUEST_AVERAGE_PRICES_SQL,
    "request_totals_as_known": requests.REQUEST_TOTALS_AS_KNOWN_SQL,
    "year_value_vintages": vintages.YEAR_VALUE_VINTAGES_SQL,
    "near_identical_commodities": similarity.NEAR_IDENTICAL_COMMODITIES_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, name, tables):
    tables_dir = os.path.join(data_dir(), tables)
    df = getattr(catalog, name)(spark, tables_dir)
    got = df.collect()
    columns, expected = duckdb_rows(tables_dir, PAIRS[name])
    assert_same_rows(got, df.columns, expected, columns)
