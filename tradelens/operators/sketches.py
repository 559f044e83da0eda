"""Approximate and robust statistics over trade lines.

Distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna quantile summary): each task keeps
a fixed-size sketch per key and only sketches cross the shuffle.
"""

from __future__ import annotations

import itertools
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import evaluate_once, finite_double
from tradelens.functions.text import jtrim
from tradelens.plans.lineage import cut_lineage
from tradelens.sources.fields import data_rows, sql_data_rows


def approx_distinct_commodities_per_country(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog estimate of distinct codes per country.

    With a relative standard deviation of 1%, a 5% error is five standard
    deviations; small counts are exact through linear counting.
    """
    rows = data_rows(lines, fields=("country", "comm_code"))
    keyed = rows.select(
        jtrim("country").alias("country"), F.nullif(jtrim("comm_code"), F.lit("")).alias("code")
    ).where(F.col("country") != "")
    return keyed.groupBy("country").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("code", rsd).alias("approx_codes"),
    )


def approx_price_quantiles_per_year(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of finite prices per trimmed year.

    The rank error of each quantile is at most ``n / accuracy``.
    """
    rows = data_rows(lines, fields=("year", "price"))
    priced = evaluate_once(rows, [jtrim("year").alias("year")], price=finite_double("price")).where(
        (F.col("year") != "") & F.col("price").isNotNull()
    )
    agg = priced.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "year",
        "n_prices",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def category_heavy_hitters(lines: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Categories holding at least ``threshold`` of the lines that have one.

    Categories are few (their number does not grow with the data), so the
    counts are exact: a hash aggregate keeps one counter per category in
    each task, which is the bounded memory a frequent-items sketch would
    give, without its error.
    """
    rows = data_rows(lines, fields=("category",))
    cats = rows.select(jtrim("category").alias("category")).where(F.col("category") != "")
    counted = cut_lineage(
        cats.groupBy("category").agg(F.count(F.lit(1)).alias("est_transactions"))
    )
    # The total is one number; it comes back to the driver as the threshold.
    total = counted.agg(F.sum("est_transactions")).first()[0] or 0
    return counted.where(F.col("est_transactions") >= F.lit(threshold * total)).select(
        "category", "est_transactions"
    )


def fold_country_name(name: str | None) -> str | None:
    """NFKC, strip white space, drop one pair of enclosing quotes, lower-case."""
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name).strip()
    if len(text) >= 2 and text[0] == '"' and text[-1] == '"':
        text = text[1:-1]
    # Character by character: lower-casing the whole text would give a capital
    # sigma another form at the end of a word.
    return "".join(character.lower() for character in text)


def _fold_names(names: pd.Series) -> pd.Series:
    return names.map(fold_country_name)


def country_spelling_variants(lines: DataFrame) -> DataFrame:
    """Spellings of a country that fold to the same name, with counts per spelling.

    Spellings are counted first, so the Unicode folding (a vectorized
    Python function, as Spark has no NFKC) runs once per distinct spelling
    rather than once per line.
    """
    rows = data_rows(lines, fields=("country",))
    spellings = rows.groupBy(F.col("country").alias("spelling")).agg(
        F.count(F.lit(1)).alias("transactions")
    )
    fold = F.pandas_udf(_fold_names, "string")
    folded = spellings.withColumn("folded", fold("spelling")).where(F.col("folded") != "")
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        folded.withColumn("_variants", variants)
        .where(F.col("_variants") >= 2)
        .select("folded", "spelling", "transactions")
    )


def sigma_clipped_mean_price(lines: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Mean and spread per commodity and year after repeated 3-sigma clipping."""
    rows = data_rows(lines, fields=("comm_code", "year", "price"))
    priced = evaluate_once(
        rows,
        [jtrim("comm_code").alias("comm_code"), jtrim("year").alias("year")],
        price=finite_double("price"),
    ).where((F.col("comm_code") != "") & (F.col("year") != "") & F.col("price").isNotNull())
    return sigma_clip(cut_lineage(priced), ["comm_code", "year"], sigmas)


# Rounds of clipping for each time that the groups are written out.
ROUNDS_PER_JOB = 4
# With more prices than this, groups are written out in each round.
MANY_PRICES = 1_000_000


def sigma_clip(priced: DataFrame, keys: list[str], sigmas: float = 3.0) -> DataFrame:
    """Repeatedly drop the prices more than ``sigmas`` deviations from their group's mean.

    What a round keeps is a range of prices, so a group is carried from round
    to round as one row: the range kept so far, with its mean and population
    standard deviation. Each round aggregates prices partially in every task, so
    a group of any size is spread over all of them. A group is final as soon as both
    ends of its range lie near enough to the mean, which takes no further look at its
    prices. After the first summary, and again after every few rounds, only the
    prices of groups that still change are kept. While there are many, groups are written
    out in each round: their size is then known, so they can be sent to the prices,
    which would otherwise be sorted anew in each round.
    """

    def near(price: str):
        return F.abs(F.col(price) - F.col("mean")) <= F.lit(sigmas) * F.col("std")

    def summary(rows: DataFrame, number: int, total, iterations) -> DataFrame:
        same = F.min("price") == F.max("price")
        # Identical prices have no spread, although a rounded mean may sit an
        # ulp away from them.
        groups = rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_kept"),
            F.when(same, F.min("price")).otherwise(F.avg("price")).alias("mean"),
            F.when(same, F.lit(0.0)).otherwise(F.stddev_pop("price")).alias("std"),
            F.min("price").alias("_low"),
            F.max("price").alias("_high"),
            total.alias("_total"),
            iterations.alias("iterations"),
        )
        final = F.when(near("_low") & near("_high"), F.lit(number))
        return groups.withColumn("iterations", F.coalesce("iterations", final))

    groups = summary(priced, 1, F.count(F.lit(1)), F.first(F.lit(None).cast("int")))
    result, many = None, True
    for number in itertools.count(2):
        narrow = number % ROUNDS_PER_JOB == 2
        if narrow or many:
            groups = cut_lineage(groups)
            final = groups.where("iterations IS NOT NULL").select(
                *keys, "mean", "std", "n_kept", (F.col("_total") - F.col("n_kept")).alias("n_removed"), "iterations"
            )
            result = final if result is None else result.unionByName(final)
            groups = groups.where("iterations IS NULL")
            if groups.isEmpty():
                return result
        if narrow:
            priced = cut_lineage(priced.join(groups.select(*keys), keys, "left_semi"))
            many = priced.count() > MANY_PRICES
        within = F.col("price").between(F.col("_low"), F.col("_high")) & (F.col("iterations").isNotNull() | near("price"))
        kept = priced.join(groups.drop("n_kept"), keys).where(within)
        groups = summary(kept, number, F.first("_total"), F.first("iterations"))


# Reference SQL (DuckDB, over a ``trade_lines`` view) for the exact
# heavy-hitter counts.

CATEGORY_HEAVY_HITTERS_SQL = f"""WITH {sql_data_rows()},
c AS (SELECT t_category AS category, count(*) AS n FROM d WHERE t_category <> '' GROUP BY 1)
SELECT category, n AS est_transactions FROM c WHERE n >= 0.02 * (SELECT sum(n) FROM c)"""
