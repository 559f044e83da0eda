"""How the recorded trade value of each year grew and was revised over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import finite_double
from tradelens.operators.records import NATURAL_KEY, keyed_versions
from tradelens.operators.spans import place_nodes, span_nodes
from tradelens.sources.fields import data_rows, sql_data_rows


def _month_number(time: str) -> Column:
    """Months (UTC) since January of year 0, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def year_value_vintages(table: DataFrame) -> DataFrame:
    """Records and trade value of each year, as known at the end of every month of deliveries.

    A record is a country, year, commodity code and flow. Its state at a month's end is
    its row that landed last until then, and stays in force until a month brings another.
    Months run on to the last one in which any data row landed.
    """
    first, last = (
        data_rows(table, keep=["landed_at"], fields=())
        .agg(F.min(_month_number("landed_at")), F.max(_month_number("landed_at"))).first()
    )
    if last is None:
        first = last = 0
    levels = (last - first + 1).bit_length()
    states = (
        keyed_versions(table).withColumn("month", _month_number("landed_at") - first)
        .groupBy(*NATURAL_KEY, "month")
        .agg(F.max(F.struct("landed_at", "source_file", "byte_offset", "price")).alias("last"))
    )
    by_month = Window.partitionBy(*NATURAL_KEY).orderBy("month")
    in_force = states.select(
        "year", "month", F.coalesce(F.lead("month").over(by_month), F.lit(1 << levels)).alias("end"),
        F.coalesce(finite_double("last.price"), F.lit(0.0)).alias("price"),
    )
    spans = in_force.groupBy("year", "month", "end").agg(F.count("*").alias("n"), F.sum("price").alias("v"))
    sums = (
        spans.select("year", "month", "n", "v", F.explode(span_nodes("month", "end", levels)).alias("node"))
        .groupBy("year", "node").agg(F.min("month").alias("month"), F.sum("n").alias("n"), F.sum("v").alias("v"))
    )
    months = (
        sums.groupBy("year").agg(F.min("month").alias("first"))
        .select("year", F.explode(F.sequence("first", F.lit(last - first))).alias("month"))
        .select("year", "month", F.explode(place_nodes("month", levels)).alias("node"))
    )
    number = F.col("month") + first
    return (
        months.join(sums.drop("month"), ["year", "node"])
        .groupBy("year", "month").agg(F.sum("n").alias("records"), F.sum("v").alias("value"))
        .select(
            "year", F.make_date(F.floor(number / 12).cast("int"), number % 12 + 1, F.lit(1)).alias("month"),
            "records", "value",
        )
    )


# DuckDB over ``trade_lines``: every month is tested against every state.
YEAR_VALUE_VINTAGES_SQL = f"""WITH {sql_data_rows("source_file, byte_offset, landed_at")},
s AS (SELECT t_year AS year, date_trunc('month', landed_at)::DATE AS since,
    CASE WHEN isfinite(price_num) THEN price_num ELSE 0 END AS state,
    lead(date_trunc('month', landed_at)::DATE) OVER (
      PARTITION BY t_country, t_year, t_comm_code, t_flow ORDER BY landed_at) AS until
  FROM (SELECT * FROM d WHERE t_country <> '' AND t_year <> '' AND t_comm_code <> '' AND t_flow <> ''
    QUALIFY row_number() OVER (PARTITION BY t_country, t_year, t_comm_code, t_flow, date_trunc('month', landed_at)
      ORDER BY landed_at DESC, source_file DESC, byte_offset DESC) = 1)),
m AS (SELECT unnest(generate_series(min(date_trunc('month', landed_at)), max(date_trunc('month', landed_at)),
    INTERVAL 1 MONTH))::DATE AS month FROM d)
SELECT year, month, count(*) AS records, sum(state) AS value
FROM m JOIN s ON since <= month AND (until IS NULL OR until > month) GROUP BY 1, 2"""
