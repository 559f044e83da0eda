"""Text reports: render results as ``key<TAB>value`` lines and write them.

Results stay typed DataFrames until the sink. Rendering sorts by the
report key in code-point order (Spark compares strings by their UTF-8
bytes, which is the same order) and numbers print in Java's double form.

Writes refuse an existing folder, so a report is never mixed with an
older one. The lines are range-partitioned on the sort key: each part file
holds one ordered slice, and reading the parts in name order gives the
report in order, without funnelling it through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import java_double_text
from tradelens.plans.lineage import cut_lineage

MAX_LABEL = "Transação mais cara em {year} no {place}"
MIN_LABEL = "Transação mais barata em {year} no {place}"


def render_counts(df: DataFrame, key: str, value: str = "transactions") -> DataFrame:
    """``key<TAB>value`` lines with their sort key, for counts and means."""
    text = F.when(
        F.col(value).cast("string").isNull(), F.lit("null")
    ).otherwise(F.col(value).cast("string"))
    return df.select(
        F.col(key).alias("sort_key"), F.concat_ws("\t", F.col(key), text).alias("line")
    )


def render_means(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>mean`` lines, means printed as Java doubles."""
    return df.select(
        F.col(key).alias("sort_key"),
        F.concat_ws("\t", F.col(key), java_double_text(value)).alias("line"),
    )


def number_in_order(df: DataFrame, order: list[str], name: str = "line_no") -> DataFrame:
    """Add consecutive numbers from 1 following ``order``, without a global window.

    The rows are range-sorted and written once; each gets its partition and
    position from ``monotonically_increasing_id`` (partition index in the
    upper bits). Per-partition counts, one row per partition, give every
    partition its starting number. No task ever holds more than its own
    partition.
    """
    ids = F.monotonically_increasing_id()
    tagged = cut_lineage(
        df.orderBy(*order).select(
            "*",
            F.shiftrightunsigned(ids, 33).alias("_part"),
            ids.bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"),
        )
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    numbered = tagged.join(F.broadcast(starts), "_part").withColumn(
        name, (F.col("_start") + F.col("_pos") + 1).cast("bigint")
    )
    return numbered.drop("_part", "_pos", "_start")


def number_lines(rendered: DataFrame) -> DataFrame:
    """Number rendered lines from 1 in sort-key order."""
    return number_in_order(rendered, ["sort_key", "line"]).select("line_no", "line")


def price_extremes_text_report(extremes: DataFrame) -> DataFrame:
    """``year;country<TAB>MinPrice: a (Amount: b), MaxPrice: c (Amount: d)`` lines."""
    key = F.concat_ws(";", "year", "country")
    body = F.concat(
        F.lit("MinPrice: "),
        java_double_text("min_price"),
        F.lit(" (Amount: "),
        F.coalesce(F.col("min_amount"), F.lit("null")),
        F.lit("), MaxPrice: "),
        java_double_text("max_price"),
        F.lit(" (Amount: "),
        F.coalesce(F.col("max_amount"), F.lit("null")),
        F.lit(")"),
    )
    rendered = extremes.select(key.alias("sort_key"), F.concat_ws("\t", key, body).alias("line"))
    return number_lines(rendered)


def price_range_text_report(
    price_range: DataFrame, year: str = "2016", place: str = "Brasil"
) -> DataFrame:
    """The maximum line, then the minimum line, each labelled in Portuguese.

    'MAX' sorts before 'MIN', which puts the maximum first.
    """
    label = F.when(
        F.col("extreme") == "MAX", F.lit(MAX_LABEL.format(year=year, place=place))
    ).otherwise(F.lit(MIN_LABEL.format(year=year, place=place)))
    rendered = price_range.select(
        F.col("extreme").alias("sort_key"),
        F.concat_ws("\t", label, java_double_text("price")).alias("line"),
    )
    return number_lines(rendered)


def write_lines(rendered: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write rendered lines to a new folder, ordered across part files.

    ``rendered`` has ``sort_key`` and ``line`` (or ``line_no`` and ``line``).
    Fails if ``path`` exists.
    """
    order_col = "line_no" if "line_no" in rendered.columns else "sort_key"
    ordered = rendered.select(order_col, "line")
    if partitions:
        ordered = ordered.repartitionByRange(partitions, order_col)
    ordered = ordered.orderBy(order_col, "line")
    ordered.select("line").write.mode("errorifexists").text(path)


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written report in order: file_no from 0, line_no from 1, line.

    Files follow each other by name. A large file may be read in several
    blocks; within one, Spark's row ids follow the lines.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    lines = number_in_order(text, ["_file", "_block", "_row"])
    files = number_in_order(lines.select("_file").distinct(), ["_file"], "_number")
    return lines.join(files, "_file").select(
        (F.col("_number") - 1).cast("int").alias("file_no"), "line_no", "line"
    )


def write_count_report(df: DataFrame, key: str, path: str, value: str = "transactions") -> None:
    """Write a ``key<TAB>count`` report sorted by key."""
    write_lines(render_counts(df, key, value), path)

