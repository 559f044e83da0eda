"""A small weighted sample of trade lines from which totals can be estimated.

Priority sampling: each row draws a number between 0 and 1, and its price
divided by that number is its priority. The rows of highest priority are the
sample, and the highest priority left out is its threshold. A sampled row then
stands for its price or the threshold, whichever is greater. Added up over the
sampled rows of any group, this estimates the group's total without bias,
whatever the group and whenever it is chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import evaluate_once, finite_double
from tradelens.functions.text import jtrim
from tradelens.operators.records import POSITION
from tradelens.plans.lineage import cut_lineage
from tradelens.sources.fields import data_rows

# Priorities are counted in steps of an eighth of a doubling, so there are never
# more than some 17,000 counts.
_STEPS_PER_DOUBLING = 8
_LARGEST = 1.7e308


def _drawn(seed: int):
    """A number between 0 and 1, both excluded, fixed by a row's position and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *POSITION), 11)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))


def _highest(rows: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows of highest priority, a position counting once.

    Rows are counted by size of priority first, so that only about twice as many
    rows as wanted are compared. Repeated rows may have been among those
    counted; if too few are left without them, lower priorities join in.
    """
    size = F.floor(F.log2("priority") * _STEPS_PER_DOUBLING)
    sizes = sorted(rows.groupBy(size.alias("size")).count().collect(), reverse=True)
    order = [F.col("priority").desc(), *POSITION]
    wanted, reached, taken = 2 * count, 0, 0
    while True:
        while taken < len(sizes) and reached < wanted:
            reached += sizes[taken]["count"]
            taken += 1
        within = rows.where(size >= sizes[taken - 1]["size"]) if taken < len(sizes) else rows
        top = cut_lineage(within.dropDuplicates(POSITION).orderBy(*order).limit(count))
        if taken == len(sizes) or top.count() == count:
            return top
        wanted *= 2


def weighted_trade_sample(table: DataFrame, k: int = 10_000, seed: int = 42) -> DataFrame:
    """``k`` data rows with a positive, finite price, dearer ones likelier; all if there are fewer.

    Returns source_file, byte_offset, year, price and ``estimate``, what the row
    stands for in totals. Rows at one position are copies and count once. The same
    seed and rows give the same sample.
    """
    rows = data_rows(table, keep=POSITION, fields=("year", "price"))
    priced = evaluate_once(rows, [*POSITION, jtrim("year").alias("year")], price=finite_double("price"))
    priority = F.least(F.col("price") / _drawn(seed), F.lit(_LARGEST))
    candidates = cut_lineage(priced.where("price > 0").withColumn("priority", priority))
    place = F.row_number().over(Window.orderBy(F.col("priority").desc(), *POSITION))
    # At most k + 1 rows are put in order here.
    top = _highest(candidates, k + 1).withColumn("place", place)
    # Only this one number passes through the driver.
    threshold = top.where(F.col("place") == k + 1).agg(F.max("priority")).first()[0] or 0.0
    return top.where(F.col("place") <= k).select(
        *POSITION, "year", "price", F.greatest("price", F.lit(threshold)).alias("estimate")
    )
