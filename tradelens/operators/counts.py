"""Transaction counts over trade lines.

Every function takes a DataFrame of raw feed lines (a ``value`` column) and
returns a typed result. Counts are partial-aggregated on the map side, so
only one row per key and task crosses the shuffle, whatever the skew of a
country or year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.text import jtrim
from tradelens.sources.fields import data_rows, sql_data_rows

FLOW_COLUMNS = {
    "exports": "Export",
    "imports": "Import",
    "re_exports": "Re-Export",
    "re_imports": "Re-Import",
}


def country_transaction_count(lines: DataFrame, country: str = "Brazil") -> DataFrame:
    """Rows whose trimmed country equals ``country`` exactly.

    One row when anything matches, no rows otherwise: the key is grouped,
    not globally aggregated, so an empty match stays empty.
    """
    rows = data_rows(lines, fields=("country",))
    matched = rows.where(jtrim("country") == F.lit(country))
    return matched.groupBy(F.lit(country).alias("country")).agg(
        F.count(F.lit(1)).alias("transactions")
    )


def _count_by_trimmed(lines: DataFrame, field: str) -> DataFrame:
    rows = data_rows(lines, fields=(field,))
    key = rows.select(jtrim(field).alias(field)).where(F.col(field) != "")
    return key.groupBy(field).agg(F.count(F.lit(1)).alias("transactions"))


def transactions_per_year(lines: DataFrame) -> DataFrame:
    """Rows per trimmed, non-empty year; the year is text, never parsed."""
    return _count_by_trimmed(lines, "year")


def transactions_per_category(lines: DataFrame) -> DataFrame:
    """Rows per trimmed, non-empty category, case kept."""
    return _count_by_trimmed(lines, "category")


def transactions_per_country(lines: DataFrame) -> DataFrame:
    """Rows per trimmed, non-empty country, case and accents kept."""
    return _count_by_trimmed(lines, "country")


def transactions_per_raw_category(lines: DataFrame) -> DataFrame:
    """Rows per category exactly as written, padded and blank spellings included."""
    rows = data_rows(lines, fields=("category",))
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("transactions"))


def flow_counts_per_country_year(lines: DataFrame) -> DataFrame:
    """Counts per trimmed country and year with one column per trade flow."""
    rows = data_rows(lines, fields=("country", "year", "flow"))
    keyed = rows.select(
        jtrim("country").alias("country"), jtrim("year").alias("year"), jtrim("flow").alias("flow")
    ).where((F.col("country") != "") & (F.col("year") != ""))
    known = list(FLOW_COLUMNS.values())
    aggs = [
        F.count(F.when(F.col("flow") == F.lit(flow), 1)).alias(name)
        for name, flow in FLOW_COLUMNS.items()
    ]
    aggs.append(F.count(F.when(~F.col("flow").isin(known), 1)).alias("other_flows"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return keyed.groupBy("country", "year").agg(*aggs)


def _three_keys(lines: DataFrame) -> DataFrame:
    rows = data_rows(lines, fields=("country", "year", "category"))
    return rows.select(
        jtrim("country").alias("country"),
        jtrim("year").alias("year"),
        jtrim("category").alias("category"),
    )


def _three_reports(keys: DataFrame) -> DataFrame:
    """Counts per country, per year and per category from one scan.

    Grouping sets expand each row three ways before the partial aggregate,
    so the input is read once and shuffled once for all three reports.
    """
    grouped = keys.groupingSets(
        [["country"], ["year"], ["category"]], "country", "year", "category"
    ).agg(F.count(F.lit(1)).alias("transactions"), F.grouping_id().alias("_gid"))
    report = (
        F.when(F.col("_gid") == 3, F.lit("country"))
        .when(F.col("_gid") == 5, F.lit("year"))
        .otherwise(F.lit("category"))
    )
    key = F.coalesce(F.col("country"), F.col("year"), F.col("category"))
    return grouped.select(report.alias("report"), key.alias("key"), "transactions")


def three_count_reports(lines: DataFrame, country: str = "Brazil") -> DataFrame:
    """The one-country count, per-year counts and per-category counts together.

    Keys are filtered after aggregating, so all three reports come from the
    same pass: the country report keeps only ``country``, the other two drop
    empty keys.
    """
    out = _three_reports(_three_keys(lines))
    keep = F.when(F.col("report") == "country", F.col("key") == F.lit(country)).otherwise(
        F.col("key") != ""
    )
    return out.where(keep)


def three_count_reports_all_countries(lines: DataFrame) -> DataFrame:
    """Counts per country, per year and per category, empty keys dropped."""
    return _three_reports(_three_keys(lines)).where(F.col("key") != "")


def distinct_commodities_per_country(lines: DataFrame) -> DataFrame:
    """Exact distinct commodity codes and categories per trimmed country."""
    rows = data_rows(lines, fields=("country", "comm_code", "category"))
    keyed = rows.select(
        jtrim("country").alias("country"),
        F.nullif(jtrim("comm_code"), F.lit("")).alias("comm_code"),
        F.nullif(jtrim("category"), F.lit("")).alias("category"),
    ).where(F.col("country") != "")
    return keyed.groupBy("country").agg(
        F.count_distinct("comm_code").alias("n_codes"),
        F.count_distinct("category").alias("n_categories"),
        F.count(F.lit(1)).alias("transactions"),
    )


def commodity_category_conflicts(lines: DataFrame) -> DataFrame:
    """Commodity codes filed under two or more categories, one row per pair."""
    rows = data_rows(lines, fields=("comm_code", "category"))
    keyed = rows.select(
        jtrim("comm_code").alias("comm_code"), jtrim("category").alias("category")
    ).where((F.col("comm_code") != "") & (F.col("category") != ""))
    pairs = keyed.groupBy("comm_code", "category").agg(F.count(F.lit(1)).alias("transactions"))
    # The pair table is already aggregated, so the per-code window sorts one
    # row per (code, category), not one per trade line.
    per_code = Window.partitionBy("comm_code")
    return pairs.withColumn("n_categories", F.count(F.lit(1)).over(per_code)).where(
        F.col("n_categories") >= 2
    )


# Reference SQL (DuckDB, over a ``trade_lines`` view) stating what each
# count returns; the tests compare the Spark jobs with it.

_ROWS = sql_data_rows()

COUNTRY_TRANSACTION_COUNT_SQL = f"""WITH {_ROWS}
SELECT 'Brazil' AS country, count(*) AS transactions FROM d
WHERE t_country = 'Brazil' HAVING count(*) > 0"""

TRANSACTIONS_PER_YEAR_SQL = f"""WITH {_ROWS}
SELECT t_year AS year, count(*) AS transactions FROM d WHERE t_year <> '' GROUP BY 1"""

TRANSACTIONS_PER_CATEGORY_SQL = f"""WITH {_ROWS}
SELECT t_category AS category, count(*) AS transactions FROM d
WHERE t_category <> '' GROUP BY 1"""

TRANSACTIONS_PER_COUNTRY_SQL = f"""WITH {_ROWS}
SELECT t_country AS country, count(*) AS transactions FROM d
WHERE t_country <> '' GROUP BY 1"""

TRANSACTIONS_PER_RAW_CATEGORY_SQL = f"""WITH {_ROWS}
SELECT category, count(*) AS transactions FROM d GROUP BY 1"""

FLOW_COUNTS_PER_COUNTRY_YEAR_SQL = f"""WITH {_ROWS}
SELECT t_country AS country, t_year AS year,
  count(*) FILTER (WHERE t_flow = 'Export') AS exports,
  count(*) FILTER (WHERE t_flow = 'Import') AS imports,
  count(*) FILTER (WHERE t_flow = 'Re-Export') AS re_exports,
  count(*) FILTER (WHERE t_flow = 'Re-Import') AS re_imports,
  count(*) FILTER (WHERE t_flow NOT IN ('Export', 'Import', 'Re-Export', 'Re-Import'))
    AS other_flows,
  count(*) AS total
FROM d WHERE t_country <> '' AND t_year <> '' GROUP BY 1, 2"""

THREE_COUNT_REPORTS_SQL = f"""WITH {_ROWS}
SELECT 'country' AS report, t_country AS key, count(*) AS transactions FROM d
WHERE t_country = 'Brazil' GROUP BY 2
UNION ALL
SELECT 'year', t_year, count(*) FROM d WHERE t_year <> '' GROUP BY 2
UNION ALL
SELECT 'category', t_category, count(*) FROM d WHERE t_category <> '' GROUP BY 2"""

THREE_COUNT_REPORTS_ALL_COUNTRIES_SQL = f"""WITH {_ROWS}
SELECT 'country' AS report, t_country AS key, count(*) AS transactions FROM d
WHERE t_country <> '' GROUP BY 2
UNION ALL
SELECT 'year', t_year, count(*) FROM d WHERE t_year <> '' GROUP BY 2
UNION ALL
SELECT 'category', t_category, count(*) FROM d WHERE t_category <> '' GROUP BY 2"""

DISTINCT_COMMODITIES_PER_COUNTRY_SQL = f"""WITH {_ROWS}
SELECT t_country AS country,
  count(DISTINCT NULLIF(t_comm_code, '')) AS n_codes,
  count(DISTINCT NULLIF(t_category, '')) AS n_categories,
  count(*) AS transactions
FROM d WHERE t_country <> '' GROUP BY 1"""

COMMODITY_CATEGORY_CONFLICTS_SQL = f"""WITH {_ROWS},
p AS (SELECT t_comm_code AS comm_code, t_category AS category, count(*) AS transactions
      FROM d WHERE t_comm_code <> '' AND t_category <> '' GROUP BY 1, 2)
SELECT comm_code, category, transactions, n_categories
FROM (SELECT *, count(*) OVER (PARTITION BY comm_code) AS n_categories FROM p)
WHERE n_categories >= 2"""
