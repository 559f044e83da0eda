"""The yearly summary report, kept current from a stored summary of each file.

A delivery's lines are read once, when it arrives: a row per file and year keeps
counts, sums, extremes and a sketch of the commodity codes. The report merges
these rows. Withdrawing a file adds a mark that hides what it said so far, so
neither step reads the lines of any other file. A file that is withdrawn and
delivered again counts as delivered again.

Deliveries have names, and each name is summarised once: a run repeated after a
stop changes nothing. Sums are kept rather than means, and the sketches are merged
rather than their estimates, so it doesn't matter how lines are split into deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.numbers import evaluate_once, finite_double
from tradelens.functions.text import jtrim
from tradelens.plans.snapshots import SnapshotTable
from tradelens.sources.fields import data_rows, sql_data_rows

# 2**12 registers of a sketch: estimates are within 5 % in over 99 of 100 cases.
SKETCH_SIZE = 12

SUMMARY_SCHEMA = (
    "source_file string, version bigint, withdrawn boolean, year string, transactions bigint, "
    "n_prices bigint, price_sum double, min_price double, max_price double, codes binary"
)


def file_summaries(lines: DataFrame) -> DataFrame:
    """One row per file and trimmed year of its data rows, which can be merged with others."""
    rows = data_rows(lines, keep=["source_file"], fields=("year", "comm_code", "price"))
    code = jtrim("comm_code")
    parsed = evaluate_once(
        rows,
        ["source_file", jtrim("year").alias("year"), F.when(code != "", code).alias("code")],
        price=finite_double("price"),
    )
    return parsed.where("year <> ''").groupBy("source_file", "year").agg(
        F.count("*").alias("transactions"),
        F.count("price").alias("n_prices"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.hll_sketch_agg("code", SKETCH_SIZE).alias("codes"),
    )


def _commit(spark: SparkSession, target: str, name: str, rows: DataFrame, withdrawn: bool) -> bool:
    store = SnapshotTable(spark, target)
    parts = (store.latest() or {"parts": {}})["parts"]
    if name in parts:
        return True
    version = store.next_version()
    folder = store.new_folder(version, "summaries")
    rows.withColumns({"version": F.lit(version), "withdrawn": F.lit(withdrawn)}).write.parquet(folder)
    return store.commit_record(version, parts={**parts, name: folder})


def add_delivery(spark: SparkSession, lines: DataFrame, target: str, name: str) -> bool:
    """Summarise the ``lines`` (source_file, value) of a new delivery.

    A name that was committed before is skipped. Returns False if another run
    committed at the same time; run it again then.
    """
    return _commit(spark, target, name, file_summaries(lines), False)


def withdraw_files(spark: SparkSession, files: DataFrame, target: str, name: str) -> bool:
    """Take the named files (source_file) out of the report. Returns as :func:`add_delivery`."""
    return _commit(spark, target, name, files.select("source_file").distinct(), True)


def year_summary(spark: SparkSession, target: str) -> DataFrame:
    """Per year: rows, finite prices with their mean and extremes, and about how many codes."""
    rows = SnapshotTable(spark, target).read(SUMMARY_SCHEMA)
    hidden = rows.where("withdrawn").groupBy("source_file").agg(F.max("version").alias("hidden"))
    current = rows.where("NOT withdrawn").join(hidden, "source_file", "left").where(
        "hidden IS NULL OR version > hidden"
    )
    return current.groupBy("year").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("n_prices").alias("n_prices"),
        (F.sum("price_sum") / F.sum("n_prices")).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("approx_codes"),
    )


# DuckDB over ``trade_lines``; exact where the report has an estimate.
YEAR_SUMMARY_SQL = f"""WITH {sql_data_rows("source_file")}
SELECT t_year AS year, count(*) AS transactions, count(finite) AS n_prices, avg(finite) AS avg_price,
  min(finite) AS min_price, max(finite) AS max_price, count(DISTINCT nullif(t_comm_code, '')) AS codes
FROM (SELECT *, CASE WHEN isfinite(price_num) THEN price_num END AS finite FROM d WHERE t_year <> '')
GROUP BY 1"""
