"""Means and extremes of trade prices and quantities.

Prices (field 5) and quantities (field 8) are parsed as Java doubles. Jobs
that skip unparsable measures use :func:`java_double`; jobs that must fail
on them parse with :func:`strict_double` inside the aggregate, after every
filter, so a bad number in a row that another filter removes never fails
the query.

Means and extremes are all partial-aggregated: a task ships one buffer per
key, never one row per trade line.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.numbers import evaluate_once, is_finite, java_double, strict_double
from tradelens.functions.text import equals_ignore_case, jtrim
from tradelens.sources.fields import data_rows, sql_data_rows

# Seeds of the legacy extremes reports: the maximum started at the smallest
# positive double and the minimum at the largest finite double.
LEGACY_MAX_SEED = 4.9e-324
LEGACY_MIN_SEED = sys.float_info.max


def _not_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def average_price_per_year(lines: DataFrame, country: str = "Brazil") -> DataFrame:
    """Mean price per raw year for one country matched ignoring case.

    The country is compared untrimmed, character by character ignoring
    case; the year key is the field as written. Unparsable prices are
    skipped; a NaN price makes its year's mean NaN.
    """
    rows = data_rows(lines, fields=("country", "year", "price"))
    priced = evaluate_once(
        rows.where(equals_ignore_case("country", country)), ["year"], price=java_double("price")
    )
    return (
        priced.where(F.col("price").isNotNull())
        .groupBy("year")
        .agg(F.avg("price").alias("avg_price"))
    )


def average_export_amount_per_year(
    lines: DataFrame, country: str = "Brazil", flow: str = "Export"
) -> DataFrame:
    """Mean quantity (field 8) per trimmed year for one country and flow.

    Blank quantities are skipped; any other quantity that is not a Java
    number fails the query.
    """
    rows = data_rows(lines, fields=("country", "year", "flow", "amount"))
    matched = rows.where(
        (jtrim("country") == F.lit(country))
        & (jtrim("flow") == F.lit(flow))
        & (jtrim("amount") != "")
    )
    return matched.groupBy(jtrim("year").alias("year")).agg(
        F.avg(strict_double("amount", "quantity")).alias("avg_amount")
    )


def average_price_per_country_year(lines: DataFrame) -> DataFrame:
    """Mean parsed price per trimmed country and trimmed year."""
    rows = data_rows(lines, fields=("country", "year", "price"))
    priced = evaluate_once(
        rows,
        [jtrim("country").alias("country"), jtrim("year").alias("year")],
        price=java_double("price"),
    ).where((F.col("country") != "") & F.col("price").isNotNull())
    return priced.groupBy("country", "year").agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("n_prices")
    )


def average_amount_per_country_year_flow(lines: DataFrame) -> DataFrame:
    """Mean parsed quantity per trimmed country, year and flow, with skip counts."""
    rows = data_rows(lines, fields=("country", "year", "flow", "amount"))
    keyed = rows.select(
        jtrim("country").alias("country"),
        jtrim("year").alias("year"),
        jtrim("flow").alias("flow"),
        java_double("amount").alias("amount"),
    ).where(F.col("country") != "")
    return keyed.groupBy("country", "year", "flow").agg(
        F.avg("amount").alias("avg_amount"),
        F.count("amount").alias("n_amounts"),
        F.count_if(F.col("amount").isNull()).alias("n_skipped"),
    )


def price_range_for_country_year(
    lines: DataFrame,
    country: str = "Brazil",
    year: str = "2016",
    legacy_extremes: bool = False,
) -> DataFrame:
    """Highest and lowest price for one country and raw year, as two rows.

    ``extreme`` is 'MAX' or 'MIN'. NaN never wins; when every price is NaN
    both prices are NULL. With ``legacy_extremes`` the legacy report's seeds
    come back instead: a maximum must beat the smallest positive double and
    a minimum the largest finite double, else the seed is reported.
    """
    rows = data_rows(lines, fields=("country", "year", "price"))
    matched = evaluate_once(
        rows.where(equals_ignore_case("country", country) & (F.col("year") == F.lit(year))),
        [],
        p=java_double("price"),
    )
    p = F.col("p")
    if legacy_extremes:
        # Spark orders NaN above every number, so NaN is excluded explicitly.
        hi_ok = ~F.isnan(p) & (p > F.lit(LEGACY_MAX_SEED))
        lo_ok = ~F.isnan(p) & (p < F.lit(LEGACY_MIN_SEED))
        hi = F.coalesce(F.max(F.when(hi_ok, p)), F.lit(LEGACY_MAX_SEED))
        lo = F.coalesce(F.min(F.when(lo_ok, p)), F.lit(LEGACY_MIN_SEED))
    else:
        hi = F.max(_not_nan(p))
        lo = F.min(_not_nan(p))
    agg = (
        matched.where(p.isNotNull())
        .groupBy(F.lit(year).alias("_year"))
        .agg(hi.alias("MAX"), lo.alias("MIN"))
    )
    return agg.unpivot([], ["MAX", "MIN"], "extreme", "price")


def extremes_with_amounts(priced: DataFrame, keys: list[str], legacy: bool) -> DataFrame:
    """Lowest and highest price per key, each with the amount of its row.

    The minimum is ``min(struct(price, amount))`` and the maximum
    ``min(struct(-price, amount))``, so ties on price go to the smallest
    amount text at both ends and the answer does not depend on row order.
    """
    p = F.col("price")
    if legacy:
        # Spark orders NaN above every number, so NaN is excluded explicitly.
        lo_ok = ~F.isnan(p) & (p < F.lit(LEGACY_MIN_SEED))
        hi_ok = ~F.isnan(p) & (p > F.lit(LEGACY_MAX_SEED))
    else:
        lo_ok = ~F.isnan(p)
        hi_ok = ~F.isnan(p)
    lo = F.min(F.when(lo_ok, F.struct(p.alias("p"), F.col("amount").alias("a"))))
    hi = F.min(F.when(hi_ok, F.struct((-p).alias("p"), F.col("amount").alias("a"))))
    agg = priced.groupBy(*keys).agg(lo.alias("_lo"), hi.alias("_hi"))
    min_price = F.col("_lo.p")
    max_price = -F.col("_hi.p")
    min_amount = F.col("_lo.a")
    max_amount = F.col("_hi.a")
    if legacy:
        min_price = F.coalesce(min_price, F.lit(LEGACY_MIN_SEED))
        max_price = F.coalesce(max_price, F.lit(LEGACY_MAX_SEED))
        min_amount = F.coalesce(min_amount, F.lit(""))
        max_amount = F.coalesce(max_amount, F.lit(""))
    return agg.select(
        *keys,
        min_price.alias("min_price"),
        min_amount.alias("min_amount"),
        max_price.alias("max_price"),
        max_amount.alias("max_amount"),
    )


def price_extremes_per_year_country(lines: DataFrame, legacy_extremes: bool = False) -> DataFrame:
    """Per trimmed year and country, the lowest and highest price with their amounts.

    Rows with a blank price or amount are dropped; any other price that is
    not a Java number fails the query. Amounts stay text (``0042`` stays).
    A group whose prices are all NaN has four NULLs, or with
    ``legacy_extremes`` the legacy report's seed values and empty amounts.
    """
    rows = data_rows(lines, fields=("country", "year", "price", "amount"))
    present = rows.select(
        jtrim("year").alias("year"),
        jtrim("country").alias("country"),
        jtrim("price").alias("price_text"),
        jtrim("amount").alias("amount"),
    ).where((F.col("price_text") != "") & (F.col("amount") != ""))
    priced = present.select(
        "year", "country", strict_double("price_text", "price").alias("price"), "amount"
    )
    return extremes_with_amounts(priced, ["year", "country"], legacy_extremes)


def price_extremes_legacy(lines: DataFrame) -> DataFrame:
    """:func:`price_extremes_per_year_country` with the legacy report's seeds."""
    return price_extremes_per_year_country(lines, legacy_extremes=True)


def price_range_per_country_year(lines: DataFrame) -> DataFrame:
    """Highest and lowest non-NaN price per trimmed country and year."""
    rows = data_rows(lines, fields=("country", "year", "price"))
    priced = evaluate_once(
        rows,
        [jtrim("country").alias("country"), jtrim("year").alias("year")],
        price=java_double("price"),
    ).where((F.col("country") != "") & F.col("price").isNotNull())
    p = F.col("price")
    return priced.groupBy("country", "year").agg(
        F.min(_not_nan(p)).alias("min_price"),
        F.max(_not_nan(p)).alias("max_price"),
        F.count(F.lit(1)).alias("n_prices"),
    )


def country_year_summary(lines: DataFrame) -> DataFrame:
    """Line count, finite-price statistics and total quantity per country and year."""
    rows = data_rows(lines, fields=("country", "year", "price", "amount"))
    keyed = rows.select(
        jtrim("country").alias("country"),
        jtrim("year").alias("year"),
        java_double("price").alias("price"),
        java_double("amount").alias("amount"),
    ).where((F.col("country") != "") & (F.col("year") != ""))
    price = F.when(is_finite(F.col("price")), F.col("price"))
    amount = F.when(is_finite(F.col("amount")), F.col("amount"))
    return keyed.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(price).alias("n_prices"),
        F.avg(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.sum(amount).alias("total_amount"),
    )


# Reference SQL (DuckDB, over a ``trade_lines`` view). Ignoring case is
# stated as equality of lower(upper(text)).

_ROWS = sql_data_rows()
_NOT_NAN = "NOT isnan(p)"

AVERAGE_PRICE_PER_YEAR_SQL = f"""WITH {_ROWS}
SELECT year, avg(price_num) AS avg_price FROM d
WHERE lower(upper(country)) = 'brazil' AND price_num IS NOT NULL GROUP BY 1"""

AVERAGE_EXPORT_AMOUNT_PER_YEAR_SQL = f"""WITH {_ROWS}
SELECT t_year AS year,
  avg(CASE WHEN amount_num IS NULL THEN error('unparsable quantity') ELSE amount_num END)
    AS avg_amount
FROM d WHERE t_country = 'Brazil' AND t_flow = 'Export' AND t_amount <> '' GROUP BY 1"""

PRICE_RANGE_FOR_COUNTRY_YEAR_SQL = f"""WITH {_ROWS},
m AS (SELECT price_num AS p FROM d
      WHERE lower(upper(country)) = 'brazil' AND year = '2016' AND price_num IS NOT NULL),
a AS (SELECT max(p) FILTER (WHERE {_NOT_NAN}) AS hi, min(p) FILTER (WHERE {_NOT_NAN}) AS lo,
        count(*) AS n FROM m)
SELECT 'MAX' AS extreme, hi AS price FROM a WHERE n > 0
UNION ALL SELECT 'MIN', lo FROM a WHERE n > 0"""

_EXTREME_ROWS = f"""WITH {_ROWS},
m AS (SELECT t_year AS year, t_country AS country, t_amount AS a,
        CASE WHEN price_num IS NULL THEN error('unparsable price') ELSE price_num END AS p
      FROM d WHERE t_price <> '' AND t_amount <> '')"""

PRICE_EXTREMES_PER_YEAR_COUNTRY_SQL = f"""{_EXTREME_ROWS}
SELECT year, country,
  min(p) FILTER (WHERE {_NOT_NAN}) AS min_price,
  first(a ORDER BY p, a) FILTER (WHERE {_NOT_NAN}) AS min_amount,
  max(p) FILTER (WHERE {_NOT_NAN}) AS max_price,
  first(a ORDER BY p DESC, a) FILTER (WHERE {_NOT_NAN}) AS max_amount
FROM m GROUP BY 1, 2"""

_LO = f"{_NOT_NAN} AND p < 1.7976931348623157e308"
_HI = f"{_NOT_NAN} AND p > 4.9e-324"
PRICE_EXTREMES_LEGACY_SQL = f"""{_EXTREME_ROWS}
SELECT year, country,
  coalesce(min(p) FILTER (WHERE {_LO}), 1.7976931348623157e308) AS min_price,
  coalesce(first(a ORDER BY p, a) FILTER (WHERE {_LO}), '') AS min_amount,
  coalesce(max(p) FILTER (WHERE {_HI}), 4.9e-324) AS max_price,
  coalesce(first(a ORDER BY p DESC, a) FILTER (WHERE {_HI}), '') AS max_amount
FROM m GROUP BY 1, 2"""

AVERAGE_PRICE_PER_COUNTRY_YEAR_SQL = f"""WITH {_ROWS}
SELECT t_country AS country, t_year AS year, avg(price_num) AS avg_price, count(*) AS n_prices
FROM d WHERE t_country <> '' AND price_num IS NOT NULL GROUP BY 1, 2"""

AVERAGE_AMOUNT_PER_COUNTRY_YEAR_FLOW_SQL = f"""WITH {_ROWS}
SELECT t_country AS country, t_year AS year, t_flow AS flow, avg(amount_num) AS avg_amount,
  count(amount_num) AS n_amounts, count(*) - count(amount_num) AS n_skipped
FROM d WHERE t_country <> '' GROUP BY 1, 2, 3"""

PRICE_RANGE_PER_COUNTRY_YEAR_SQL = f"""WITH {_ROWS},
m AS (SELECT t_country AS country, t_year AS year, price_num AS p FROM d
      WHERE t_country <> '' AND price_num IS NOT NULL)
SELECT country, year, min(p) FILTER (WHERE {_NOT_NAN}) AS min_price,
  max(p) FILTER (WHERE {_NOT_NAN}) AS max_price, count(*) AS n_prices
FROM m GROUP BY 1, 2"""

COUNTRY_YEAR_SUMMARY_SQL = f"""WITH {_ROWS},
m AS (SELECT t_country AS country, t_year AS year,
        CASE WHEN isfinite(price_num) THEN price_num END AS p,
        CASE WHEN isfinite(amount_num) THEN amount_num END AS a
      FROM d WHERE t_country <> '' AND t_year <> '')
SELECT country, year, count(*) AS transactions, count(p) AS n_prices, avg(p) AS avg_price,
  min(p) AS min_price, max(p) AS max_price, sum(a) AS total_amount
FROM m GROUP BY 1, 2"""
