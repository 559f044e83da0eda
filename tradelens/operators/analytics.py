"""Per-country, per-year and per-commodity analytics over trade lines.

Each function aggregates first and applies windows to the aggregated
rows, so a window never sorts raw trade lines: the partitions it sorts hold
one row per (country, year) or (category, year), however skewed the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import evaluate_once, finite_double, four_digit_year
from tradelens.functions.text import jtrim
from tradelens.operators.quantiles import exact_median
from tradelens.plans.lineage import cut_lineage
from tradelens.sources.fields import data_rows, sql_data_rows

EXPORT = "Export"
IMPORT = "Import"
ROUNDS_PER_JOB = 5


def _trimmed(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    rows = data_rows(lines, fields=fields)
    return rows.select(*[jtrim(f).alias(f) for f in fields])


def trade_balance_per_country_year(lines: DataFrame) -> DataFrame:
    """Export value, import value and their difference per country and year."""
    rows = _trimmed(lines, ("country", "year", "flow", "price"))
    priced = evaluate_once(rows, ["country", "year", "flow"], price=finite_double("price")).where(
        (F.col("country") != "")
        & (F.col("year") != "")
        & F.col("flow").isin(EXPORT, IMPORT)
        & F.col("price").isNotNull()
    )
    agg = priced.groupBy("country", "year").agg(
        F.sum(F.when(F.col("flow") == EXPORT, F.col("price")).otherwise(0.0)).alias("export_value"),
        F.sum(F.when(F.col("flow") == IMPORT, F.col("price")).otherwise(0.0)).alias("import_value"),
    )
    return agg.withColumn("balance", F.col("export_value") - F.col("import_value"))


def _export_values_by_int_year(lines: DataFrame) -> DataFrame:
    rows = _trimmed(lines, ("country", "year", "flow", "price"))
    counted = evaluate_once(
        rows, ["country", "flow"], year=four_digit_year("year"), price=finite_double("price")
    ).where(
        (F.col("flow") == EXPORT)
        & (F.col("country") != "")
        & F.col("year").isNotNull()
        & F.col("price").isNotNull()
    )
    return counted.groupBy("country", "year").agg(F.sum("price").alias("export_value"))


def year_over_year_export_change(lines: DataFrame) -> DataFrame:
    """Each country's export value beside the previous calendar year's."""
    values = _export_values_by_int_year(lines)
    by_country = Window.partitionBy("country").orderBy("year")
    prev_year = F.lag("year").over(by_country)
    prev_value = F.lag("export_value").over(by_country)
    with_prev = values.select(
        "country",
        "year",
        "export_value",
        F.when(prev_year == F.col("year") - 1, prev_value).alias("prev_value"),
    )
    change = F.when(
        F.col("prev_value").isNotNull() & (F.col("prev_value") != 0),
        F.col("export_value") / F.col("prev_value") - 1,
    )
    return with_prev.withColumn("change", change)


def cumulative_exports_per_country(lines: DataFrame) -> DataFrame:
    """Running total of each country's export value over its years."""
    values = _export_values_by_int_year(lines)
    upto = (
        Window.partitionBy("country")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return values.withColumn("cumulative_value", F.sum("export_value").over(upto))


def country_export_rank_per_year(lines: DataFrame) -> DataFrame:
    """Countries ranked by export value within each year, ties sharing a rank."""
    rows = _trimmed(lines, ("country", "year", "flow", "price"))
    counted = evaluate_once(rows, ["country", "year", "flow"], price=finite_double("price")).where(
        (F.col("flow") == EXPORT)
        & (F.col("country") != "")
        & (F.col("year") != "")
        & F.col("price").isNotNull()
    )
    values = counted.groupBy("year", "country").agg(F.sum("price").alias("export_value"))
    by_year = Window.partitionBy("year").orderBy(F.col("export_value").desc())
    return values.withColumn("rank", F.rank().over(by_year).cast("int"))


def _country_category_counts(lines: DataFrame) -> DataFrame:
    rows = _trimmed(lines, ("country", "category"))
    keyed = rows.where((F.col("country") != "") & (F.col("category") != ""))
    return keyed.groupBy("country", "category").agg(F.count(F.lit(1)).alias("transactions"))


def top_categories_per_country(lines: DataFrame, k: int = 5) -> DataFrame:
    """Each country's ``k`` categories with the most lines, ranked 1..k."""
    counts = _country_category_counts(lines)
    order = Window.partitionBy("country").orderBy(
        F.col("transactions").desc(), F.col("category")
    )
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("country", "rank", "category", "transactions")


def category_share_per_country(lines: DataFrame) -> DataFrame:
    """Each category's share of its country's trade lines."""
    counts = _country_category_counts(lines)
    total = F.sum("transactions").over(Window.partitionBy("country"))
    return counts.withColumn("share", F.col("transactions") / total)


def _unit_rows(lines: DataFrame, positive_price: bool, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows with finite price and amount, amount > 0 (and price > 0 if asked)."""
    fields = ("comm_code", "year", "price", "amount") + tuple(
        f for f in ("category",) if f in extra
    )
    keep = tuple(c for c in extra if c in ("source_file", "byte_offset"))
    rows = data_rows(lines, keep=keep, fields=fields)
    typed = evaluate_once(
        rows,
        [*keep, *[jtrim(f).alias(f) for f in fields if f not in ("price", "amount")]],
        price=finite_double("price"),
        amount=finite_double("amount"),
    )
    ok = F.col("price").isNotNull() & F.col("amount").isNotNull() & (F.col("amount") > 0)
    if positive_price:
        ok = ok & (F.col("price") > 0)
    return typed.where(ok)


def unit_value_per_commodity_year(lines: DataFrame) -> DataFrame:
    """Total value over total quantity for each commodity code and year."""
    rows = _unit_rows(lines, positive_price=False).where(
        (F.col("comm_code") != "") & (F.col("year") != "")
    )
    agg = rows.groupBy("comm_code", "year").agg(
        F.sum("price").alias("total_price"),
        F.sum("amount").alias("total_amount"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        "comm_code",
        "year",
        "total_price",
        "total_amount",
        (F.col("total_price") / F.col("total_amount")).alias("unit_value"),
        "n_rows",
    )


def chained_unit_value_index(lines: DataFrame) -> DataFrame:
    """Chain-linked unit value index per category, 100 at the start of each run of years.

    Linking consecutive years telescopes: within a run of consecutive years
    the index is 100 times the unit value over the run's first unit value.
    """
    rows = _unit_rows(lines, positive_price=True, extra=("category",))
    typed = rows.select(
        "category", four_digit_year("year").alias("year"), "price", "amount"
    ).where((F.col("category") != "") & F.col("year").isNotNull())
    uv = typed.groupBy("category", "year").agg(
        (F.sum("price") / F.sum("amount")).alias("unit_value")
    )
    by_cat = Window.partitionBy("category").orderBy("year")
    run = F.col("year") - F.row_number().over(by_cat)
    with_run = uv.withColumn("_run", run)
    run_start = F.first("unit_value").over(
        Window.partitionBy("category", "_run").orderBy("year")
    )
    return with_run.select(
        "category",
        "year",
        "unit_value",
        (F.lit(100.0) * F.col("unit_value") / run_start).alias("index"),
    )


def country_year_coverage(lines: DataFrame) -> DataFrame:
    """First and last year per country, years reported, and the gaps between.

    Years are deduplicated per country before collecting, so each list holds
    at most one entry per distinct four-digit year.
    """
    rows = _trimmed(lines, ("country", "year"))
    years = (
        rows.select("country", four_digit_year("year").alias("year"))
        .where((F.col("country") != "") & F.col("year").isNotNull())
        .dropDuplicates(["country", "year"])
    )
    per_country = years.groupBy("country").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.collect_list("year").alias("_years"),
    )
    missing = F.array_sort(
        F.array_except(F.sequence("first_year", "last_year"), F.col("_years"))
    )
    return per_country.select(
        "country", "first_year", "last_year", "n_years", missing.alias("missing_years")
    )


def price_histogram_per_category(lines: DataFrame) -> DataFrame:
    """Lines per category and decimal order of magnitude of a positive price."""
    rows = _trimmed(lines, ("category", "price"))
    priced = evaluate_once(rows, ["category"], price=finite_double("price")).where(
        (F.col("category") != "") & (F.col("price") > 0)
    )
    return priced.groupBy("category", decimal_exponent(F.col("price")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("transactions")
    )


def revealed_comparative_advantage(lines: DataFrame) -> DataFrame:
    """How strongly each country specialises in exporting each category.

    ``advantage`` is the category's share of the country's export value over
    its share of all countries' export value.
    """
    rows = _trimmed(lines, ("country", "flow", "category", "price"))
    exports = evaluate_once(
        rows.where((F.col("flow") == "Export") & (F.col("country") != "") & (F.col("category") != "")),
        ["country", "category"],
        price=finite_double("price"),
    ).where(F.col("price") > 0)
    # Everything after this works on one row per country and category.
    values = cut_lineage(
        exports.groupBy("country", "category").agg(F.sum("price").alias("export_value"))
    )
    total = values.agg(F.sum("export_value")).first()[0] or 0.0
    of_country = F.sum("export_value").over(Window.partitionBy("country"))
    of_category = F.sum("export_value").over(Window.partitionBy("category"))
    share = F.col("export_value") / of_country
    return values.select(
        "country", "category", "export_value", (share / (of_category / F.lit(total))).alias("advantage")
    )


def export_fitness_and_complexity(lines: DataFrame, rounds: int = 20) -> DataFrame:
    """Rank countries by export fitness and categories by complexity.

    A country is linked to the categories it specialises in. It is fit when
    these are complex, and a category is complex when no unfit country
    exports it, so each score follows from the other's over repeated rounds.
    One row per country and per category, with its number of links; scores
    average 1 within each kind.
    """
    advantage = revealed_comparative_advantage(lines)
    # A country that exports as the world does has an advantage of 1, give or take rounding.
    pairs = advantage.where(F.col("advantage") >= 0.999999999).select("country", "category")

    def seen_from(kind: str, name: str, other: str) -> DataFrame:
        return pairs.select(F.lit(kind).alias("kind"), F.col(name).alias("name"), F.col(other).alias("other"))

    links = cut_lineage(
        seen_from("country", "country", "category").unionByName(
            seen_from("category", "category", "country")
        )
    )
    is_country = F.col("kind") == "country"

    def averaging_one(scores: DataFrame) -> DataFrame:
        means = scores.groupBy("kind").agg(F.avg("score").alias("_mean"))
        return scores.join(means, "kind").withColumn("score", F.col("score") / F.col("_mean")).drop("_mean")

    scores = links.groupBy("kind", "name").agg(
        F.count(F.lit(1)).alias("links"), F.lit(1.0).alias("score")
    )
    for number in range(1, rounds + 1):
        # A country adds up complexities; a category adds up the inverses of fitnesses.
        others = scores.select(
            F.when(is_country, "category").otherwise("country").alias("kind"),
            F.col("name").alias("other"),
            F.when(is_country, 1 / F.col("score")).otherwise(F.col("score")).alias("_part"),
        )
        total = F.sum("_part")
        scores = (
            links.join(others, ["kind", "other"])
            .groupBy("kind", "name")
            .agg(
                F.count(F.lit(1)).alias("links"),
                F.when(is_country, total).otherwise(1 / total).alias("score"),
            )
        )
        # A factor common to all scores stays one in the next round, so a few
        # rounds run as one job before the averages are divided out.
        if number % ROUNDS_PER_JOB == 0:
            scores = averaging_one(cut_lineage(scores))
    return averaging_one(scores).select("kind", "name", "links", "score")


def decimal_exponent(x: Column) -> Column:
    """floor(log10(x)) for x > 0, corrected where the logarithm rounds across a power."""
    guess = F.floor(F.log10(x)).cast("int")

    def power(exponent: Column) -> Column:
        # Read from text, a power of ten is the double nearest to it.
        return F.concat(F.lit("1e"), exponent.cast("string")).cast("double")

    too_high, too_low = power(guess) > x, power(guess + 1) <= x
    return (
        F.when(too_high, guess - 1).when(too_low, guess + 1).otherwise(guess).cast("int")
    )


def country_year_flow_cube(lines: DataFrame) -> DataFrame:
    """Counts and finite export values for every subset of country, year and flow.

    ``level`` is Spark's grouping id: 4 for country, 2 for year and 1 for
    flow when that column is rolled up.
    """
    rows = _trimmed(lines, ("country", "year", "flow", "price"))
    keyed = rows.select(
        "country", "year", "flow", finite_double("price").alias("price")
    ).where((F.col("country") != "") & (F.col("year") != "") & (F.col("flow") != ""))
    # Aggregate at the finest level first: the cube then expands one row
    # per (country, year, flow) eight ways instead of every trade line.
    finest = keyed.groupBy("country", "year", "flow").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_v")
    )
    cube = finest.cube("country", "year", "flow").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("_n").alias("transactions"),
        F.coalesce(F.sum("_v"), F.lit(0.0)).alias("value"),
    )
    return cube.select("country", "year", "flow", "level", "transactions", "value")


def median_price_per_country_year(lines: DataFrame) -> DataFrame:
    """Exact median of finite prices per trimmed country and year."""
    rows = _trimmed(lines, ("country", "year", "price"))
    priced = evaluate_once(rows, ["country", "year"], price=finite_double("price")).where(
        (F.col("country") != "") & (F.col("year") != "") & F.col("price").isNotNull()
    )
    med = exact_median(priced, ["country", "year"], "price")
    return med.select("country", "year", F.col("median").alias("median_price"), F.col("n").alias("n_prices"))


def unit_value_outliers(
    lines: DataFrame, factor: float = 10.0, min_rows: int = 5
) -> DataFrame:
    """Lines whose unit value is over ``factor`` times above or below their group median.

    Groups are commodity code and year; groups with fewer than ``min_rows``
    counted lines are skipped.
    """
    rows = _unit_rows(
        lines, positive_price=True, extra=("source_file", "byte_offset")
    ).where((F.col("comm_code") != "") & (F.col("year") != ""))
    unit = cut_lineage(
        rows.select(
            "source_file",
            "byte_offset",
            "comm_code",
            "year",
            (F.col("price") / F.col("amount")).alias("unit_value"),
        )
    )
    med = exact_median(unit, ["comm_code", "year"], "unit_value", materialize=False).where(
        F.col("n") >= min_rows
    )
    joined = unit.join(med.select("comm_code", "year", "median"), ["comm_code", "year"])
    ratio = F.col("unit_value") / F.col("median")
    return joined.select(
        "source_file", "byte_offset", "comm_code", "year", "unit_value", "median", ratio.alias("ratio")
    ).where((F.col("ratio") > factor) | (F.col("ratio") < 1.0 / factor))


# Reference SQL (DuckDB, over a ``trade_lines`` view). ``fp`` and ``fa``
# are the finite price and amount.

_ROWS = sql_data_rows("source_file, byte_offset")
_FINITE = f"""WITH {_ROWS},
v AS (SELECT *, CASE WHEN isfinite(price_num) THEN price_num END AS fp,
        CASE WHEN isfinite(amount_num) THEN amount_num END AS fa FROM d)"""
_YEAR4 = "regexp_full_match(t_year, '[0-9]{4}')"

TRADE_BALANCE_PER_COUNTRY_YEAR_SQL = f"""{_FINITE}
SELECT t_country AS country, t_year AS year,
  coalesce(sum(fp) FILTER (WHERE t_flow = 'Export'), 0) AS export_value,
  coalesce(sum(fp) FILTER (WHERE t_flow = 'Import'), 0) AS import_value,
  export_value - import_value AS balance
FROM v WHERE t_country <> '' AND t_year <> '' AND t_flow IN ('Export', 'Import')
  AND fp IS NOT NULL
GROUP BY 1, 2"""

_EXPORTS = f"""{_FINITE},
ev AS (SELECT t_country AS country, CAST(t_year AS INT) AS year, sum(fp) AS export_value
       FROM v WHERE t_flow = 'Export' AND {_YEAR4} AND t_country <> '' AND fp IS NOT NULL
       GROUP BY 1, 2)"""

YEAR_OVER_YEAR_EXPORT_CHANGE_SQL = f"""{_EXPORTS}
SELECT a.country, a.year, a.export_value, b.export_value AS prev_value,
  CASE WHEN b.export_value <> 0 THEN a.export_value / b.export_value - 1 END AS change
FROM ev a LEFT JOIN ev b ON a.country = b.country AND b.year = a.year - 1"""

CUMULATIVE_EXPORTS_PER_COUNTRY_SQL = f"""{_EXPORTS}
SELECT country, year, export_value,
  sum(export_value) OVER (PARTITION BY country ORDER BY year) AS cumulative_value
FROM ev"""

COUNTRY_EXPORT_RANK_PER_YEAR_SQL = f"""{_FINITE},
e AS (SELECT t_year AS year, t_country AS country, sum(fp) AS export_value FROM v
      WHERE t_flow = 'Export' AND t_year <> '' AND t_country <> '' AND fp IS NOT NULL
      GROUP BY 1, 2)
SELECT year, country, export_value,
  CAST(rank() OVER (PARTITION BY year ORDER BY export_value DESC) AS INT) AS rank
FROM e"""

_CATEGORY_COUNTS = f"""WITH {_ROWS},
c AS (SELECT t_country AS country, t_category AS category, count(*) AS transactions FROM d
      WHERE t_country <> '' AND t_category <> '' GROUP BY 1, 2)"""

TOP_CATEGORIES_PER_COUNTRY_SQL = f"""{_CATEGORY_COUNTS}
SELECT country, rank, category, transactions FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY transactions DESC, category)
    AS INT) AS rank FROM c)
WHERE rank <= 5"""

CATEGORY_SHARE_PER_COUNTRY_SQL = f"""{_CATEGORY_COUNTS}
SELECT country, category, transactions,
  transactions / sum(transactions) OVER (PARTITION BY country) AS share
FROM c"""

UNIT_VALUE_PER_COMMODITY_YEAR_SQL = f"""{_FINITE}
SELECT t_comm_code AS comm_code, t_year AS year, sum(fp) AS total_price,
  sum(fa) AS total_amount, sum(fp) / sum(fa) AS unit_value, count(*) AS n_rows
FROM v WHERE fp IS NOT NULL AND fa > 0 AND t_comm_code <> '' AND t_year <> ''
GROUP BY 1, 2"""

UNIT_VALUE_OUTLIERS_SQL = f"""{_FINITE},
u AS (SELECT source_file, byte_offset, t_comm_code AS comm_code, t_year AS year,
        fp / fa AS unit_value FROM v
      WHERE fp > 0 AND fa > 0 AND t_comm_code <> '' AND t_year <> ''),
m AS (SELECT comm_code, year, median(unit_value) AS median FROM u
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT u.source_file, u.byte_offset, u.comm_code, u.year, u.unit_value, m.median,
  u.unit_value / m.median AS ratio
FROM u JOIN m USING (comm_code, year)
WHERE u.unit_value / m.median > 10 OR u.unit_value / m.median < 0.1"""

MEDIAN_PRICE_PER_COUNTRY_YEAR_SQL = f"""{_FINITE}
SELECT t_country AS country, t_year AS year, median(fp) AS median_price, count(*) AS n_prices
FROM v WHERE t_country <> '' AND t_year <> '' AND fp IS NOT NULL GROUP BY 1, 2"""

CHAINED_UNIT_VALUE_INDEX_SQL = f"""WITH RECURSIVE {_FINITE[5:]},
uv AS (SELECT t_category AS category, CAST(t_year AS INT) AS year,
         sum(fp) / sum(fa) AS unit_value FROM v
       WHERE {_YEAR4} AND t_category <> '' AND fp > 0 AND fa > 0 GROUP BY 1, 2),
chain AS (
  SELECT category, year, unit_value, 100.0::DOUBLE AS index FROM uv a
  WHERE NOT EXISTS (SELECT 1 FROM uv b WHERE b.category = a.category AND b.year = a.year - 1)
  UNION ALL
  SELECT n.category, n.year, n.unit_value, c.index * n.unit_value / c.unit_value
  FROM chain c JOIN uv n ON n.category = c.category AND n.year = c.year + 1)
SELECT category, year, unit_value, index FROM chain"""

COUNTRY_YEAR_COVERAGE_SQL = f"""WITH {_ROWS},
y AS (SELECT DISTINCT t_country AS country, CAST(t_year AS INT) AS year FROM d
      WHERE {_YEAR4} AND t_country <> ''),
s AS (SELECT country, min(year) AS first_year, max(year) AS last_year,
        CAST(count(*) AS INT) AS n_years FROM y GROUP BY 1),
g AS (SELECT s.country, CAST(r.range AS INT) AS year
      FROM s, range(s.first_year, s.last_year + 1) r),
miss AS (SELECT country, list(year ORDER BY year) AS missing_years
         FROM (SELECT * FROM g EXCEPT SELECT * FROM y) GROUP BY 1)
SELECT s.country, s.first_year, s.last_year, s.n_years,
  coalesce(miss.missing_years, []::INT[]) AS missing_years
FROM s LEFT JOIN miss USING (country)"""

PRICE_HISTOGRAM_PER_CATEGORY_SQL = f"""{_FINITE},
b AS (SELECT t_category AS category, fp, CAST(floor(log10(fp)) AS INT) AS g FROM v
      WHERE t_category <> '' AND fp > 0)
SELECT category,
  CAST(CASE WHEN CAST('1e' || g AS DOUBLE) > fp THEN g - 1
            WHEN CAST('1e' || (g + 1) AS DOUBLE) <= fp THEN g + 1 ELSE g END
    AS INT) AS bucket,
  count(*) AS transactions
FROM b GROUP BY 1, 2"""

COUNTRY_YEAR_FLOW_CUBE_SQL = f"""{_FINITE}
SELECT t_country AS country, t_year AS year, t_flow AS flow,
  CAST(GROUPING(t_country, t_year, t_flow) AS INT) AS level,
  count(*) AS transactions, coalesce(sum(fp), 0) AS value
FROM v WHERE t_country <> '' AND t_year <> '' AND t_flow <> ''
GROUP BY CUBE (t_country, t_year, t_flow)"""

REVEALED_COMPARATIVE_ADVANTAGE_SQL = f"""{_FINITE},
e AS (SELECT t_country AS country, t_category AS category, sum(fp) AS export_value FROM v
      WHERE t_flow = 'Export' AND t_country <> '' AND t_category <> '' AND fp > 0 GROUP BY 1, 2)
SELECT country, category, export_value,
  export_value / sum(export_value) OVER (PARTITION BY country)
    / (sum(export_value) OVER (PARTITION BY category) / sum(export_value) OVER ()) AS advantage
FROM e"""
