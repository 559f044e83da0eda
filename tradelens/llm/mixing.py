"""Mixing the sources of a corpus to target weights.

Each source gets a budget of words. Its documents are put in a random order
that depends on their ids alone, and taken in that order until the budget is
spent to the word, over and over if the source is smaller than its budget.

The running sums behind the cut are distributed: the random order is divided
into ranges of a few thousand documents, each range is summed, and a document
adds the sum of the ranges before its own to its place within the range. So a
source that holds most of the corpus is spread over as many tasks as it needs.

Sources are equal when their names are; a null name is a source of its own.
Documents without words are never taken. Repeated rows count each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.columns import free_name

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
ROWS_PER_RANGE = 4096

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """``sources`` (source, source_size) with each source's target in words.

    In the order of their names, null last, the sources take turns at the
    weights and share the words of all by them. No target exceeds
    ``max_epochs`` times its source; what is over goes to the others by weight.
    """
    # One row per source from here on.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    most = F.col("source_size") * max_epochs
    ranked = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn.cast("int")))
    # Sources reach their limit in the order of limit per weight. One stays at
    # its limit if the share left for it would be larger.
    order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    above = order.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy(F.lit(0)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    words_left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(most).over(above), F.lit(0))
    weight_left = F.sum("weight").over(everywhere) - F.coalesce(
        F.sum("weight").over(above), F.lit(0)
    )
    levels = ranked.withColumn("level", words_left / weight_left)
    full = most / F.col("weight") <= F.col("level")
    # The level at which the first source stays below its limit holds for all others.
    shared = F.min(F.when(~full, F.struct(most / F.col("weight"), "level"))).over(everywhere)
    return levels.select(
        "source", "source_size",
        F.when(full, most.cast("double"))
        .otherwise(F.col("weight") * shared["level"])
        .alias("target"),
    )


def mix_sources(
    docs: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
    weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 1,
) -> DataFrame:
    """``docs`` with a last column saying how much of each document the mix takes.

    The column is a struct named ``mix`` (with underscores added if that name
    is taken) of source_size, target and taken. ``taken`` counts words over
    all passes: a document of 100 words with 250 taken is in the mix twice
    whole and once with its first 50 words.
    """
    rows = docs.count()
    # The top bits of the random key divide each source into ranges.
    bits = max(rows // ROWS_PER_RANGE, 1).bit_length() - 1
    mix, order, part = (free_name(docs, name) for name in ("mix", "random_key", "key_range"))
    random = F.xxhash64(F.lit(seed), docs[key])
    placed = docs.withColumn(order, F.shiftrightunsigned(random, 1)).withColumn(
        part, F.shiftright(order, 63 - bits)
    )
    ranges = placed.groupBy(F.col(source).alias("source"), F.col(part).alias("part")).agg(
        F.sum(size).alias("words")
    )
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs
    )
    before = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    starts = ranges.withColumn("before", before).alias("r").join(
        targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))
    )
    starts = starts.select(
        F.struct("r.source", "r.part", "before", "source_size", "target").alias(mix)
    )
    within = Window.partitionBy(source, part).orderBy(order, key, size).rowsBetween(
        Window.unboundedPreceding, -1
    )
    position = free_name(docs, "position")
    located = placed.withColumn(position, F.coalesce(F.sum(size).over(within), F.lit(0)))
    joined = located.join(
        starts,
        located[source].eqNullSafe(starts[f"{mix}.source"]) & (located[part] == starts[f"{mix}.part"]),
    )
    budget = F.round(F.col(f"{mix}.target")).cast("bigint")
    total = F.greatest(F.col(f"{mix}.source_size"), F.lit(1))
    passes = F.floor(budget / total)
    rest = budget - passes * total - F.col(f"{mix}.before") - F.col(position)
    taken = F.col(size) * passes + F.greatest(F.lit(0), F.least(F.col(size), rest))
    return joined.withColumn(
        mix,
        F.struct(f"{mix}.source_size", f"{mix}.target", taken.cast("bigint").alias("taken")),
    ).drop(order, part, position)


def first_words(text: Column, count: Column) -> Column:
    """A text up to the end of its ``count``-th word."""
    # Cut behind every word, so each part is a word with the space before it.
    parts = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(parts, F.lit(1), count), "")


def mixed_documents(
    docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
    weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 1,
) -> DataFrame:
    """The mix itself: a row for each time a document is taken, with the columns of ``docs``.

    At most one document per source is cut short, in the last pass.
    """
    size = free_name(docs, "size")
    mix = free_name(docs, "mix")
    sized = docs.withColumn(size, count_words(docs[text]))
    mixed = mix_sources(sized, key, source, size, weights, max_epochs, seed)
    turn = free_name(mixed, "turn")
    taken = F.col(f"{mix}.taken")
    repeated = mixed.where(taken > 0).withColumn(
        turn, F.explode(F.sequence(F.lit(1).cast("bigint"), F.ceil(taken / F.col(size))))
    )
    left = taken - (F.col(turn) - 1) * F.col(size)
    whole = F.when(left >= F.col(size), F.col(text)).otherwise(
        first_words(F.col(text), left.cast("int"))
    )
    return repeated.withColumn(text, whole).select(docs.columns)
