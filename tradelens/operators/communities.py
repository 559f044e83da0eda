"""Communities of categories that the same countries tend to export together.

Two categories are tied by every country that specialises in both; a country
with many specialities ties each pair more loosely. Communities grow by merging:
two join where this raises modularity, that is where they are tied more strongly
than chance would have it, and where each is the other's best choice, measured
against chance. All such pairs merge in one round, and rounds end when no merger
is worth while.

Pairs are built from one row per country and speciality, so their number depends
on that of categories and not on that of trade lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.analytics import revealed_comparative_advantage
from tradelens.plans.lineage import cut_lineage


def _mergers(ties: DataFrame) -> DataFrame:
    """The pairs of communities that merge next: (community, into).

    ``ties`` holds a row (a, b, tie) for both orders of each pair and for each
    community with itself; all ties add up to 1.
    """
    reach = ties.groupBy("a").agg(F.sum("tie").alias("reach"))
    chance = F.col("reach") * F.col("reach_b")
    stronger = (
        ties.where("a < b")
        .join(reach, "a")
        .join(reach.select(F.col("a").alias("b"), F.col("reach").alias("reach_b")), "b")
        # Rounded, as sums differ in their last digits from run to run.
        .select(F.struct(F.round(F.col("tie") / chance, 9).alias("strength"), "a", "b").alias("pair"))
        .where("pair.strength > 1")
    )
    choices = stronger.select(F.explode(F.array("pair.a", "pair.b")).alias("community"), "pair")
    best = choices.groupBy("community").agg(F.max("pair").alias("pair"))
    agreed = best.groupBy("pair").count().where("count = 2")
    return agreed.select(F.col("pair.b").alias("community"), F.col("pair.a").alias("into"))


def _renamed(rows: DataFrame, mergers: DataFrame, column: str) -> DataFrame:
    """``rows`` with the communities in ``column`` named as after ``mergers``."""
    new = mergers.select(F.col("community").alias(column), "into")
    return rows.join(new, column, "left").withColumn(column, F.coalesce("into", column)).drop("into")


def communities_of_specialities(specialities: DataFrame) -> DataFrame:
    """(category, community, categories) from distinct pairs of country and category.

    A community is named after its first category in order; ``categories`` is
    the number of its members.
    """
    many = specialities.groupBy("country").agg(F.count(F.lit(1)).alias("many"))
    one = specialities.join(many, "country").withColumnRenamed("category", "a")
    two = specialities.withColumnRenamed("category", "b")
    pairs = cut_lineage(one.join(two, "country").groupBy("a", "b").agg(F.sum(1 / F.col("many")).alias("tie")))
    everything = pairs.agg(F.sum("tie")).first()[0] or 1.0
    ties = pairs.withColumn("tie", F.col("tie") / everything)
    members = pairs.where("a = b").select(F.col("a").alias("category"), F.col("a").alias("community"))
    while not (mergers := cut_lineage(_mergers(ties))).isEmpty():
        members = _renamed(members, mergers, "community")
        merged = _renamed(_renamed(ties, mergers, "a"), mergers, "b")
        ties = cut_lineage(merged.groupBy("a", "b").agg(F.sum("tie").alias("tie")))
    members = cut_lineage(members.select("category", "community"))
    sizes = members.groupBy("community").agg(F.count(F.lit(1)).alias("categories"))
    return members.join(sizes, "community").select("category", "community", "categories")


def category_communities(lines: DataFrame) -> DataFrame:
    """Communities of all exported categories.

    A country specialises in a category if it exports more of it, as a share of its
    exports, than all countries together.
    """
    # A little below 1, as shares are rounded.
    advantages = revealed_comparative_advantage(lines).where("advantage > 0.999999")
    return communities_of_specialities(advantages.select("country", "category"))
