"""Commodity codes whose descriptions say nearly the same.

Sets of words are joined on their rarest words only. Two sets that share enough
words must share one of these, so no pair is missed, and frequent words bring no
candidates together unless a set has no rarer ones. Codes with the same words are
compared once, as one set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.text import jtrim
from tradelens.plans.lineage import cut_lineage
from tradelens.sources.fields import data_rows, sql_data_rows


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b, similarity) of all pairs of ``sets`` (id, words) that share enough words.

    The similarity is the number of shared words over that of all words of the
    two. ``words`` must be distinct and in one order for all sets, rarest first.
    """
    size = F.size("words")
    # Further words can't be the first shared ones of a pair that reaches the threshold.
    leading = size - F.ceil(threshold * size - 1e-9).cast("int") + 1
    placed = sets.select("id", "words", F.explode(F.slice("words", F.lit(1), leading)).alias("word"))
    a, b = (placed.select("word", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "words"))) for side in "ab")
    shared = F.array_intersect("words_a", "words_b")
    similarity = F.size(shared) / (F.size("words_a") + F.size("words_b") - F.size(shared))
    smaller = F.least(F.size("words_a"), F.size("words_b"))
    possible = smaller >= threshold * F.greatest(F.size("words_a"), F.size("words_b")) - 1e-9
    return (
        a.join(b, "word").where((F.col("id_a") < F.col("id_b")) & possible)
        # A pair that meets at several words counts at the first.
        .where(F.get(shared, F.lit(0)) == F.col("word"))
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), similarity.alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def near_identical_commodities(lines: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Pairs of commodity codes whose descriptions share at least ``threshold`` of their words.

    A code's words are those of all its descriptions, in lower case: runs of letters
    and digits. Codes without words are in no pair.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = data_rows(lines, fields=("comm_code", "commodity")).select(jtrim("comm_code").alias("code"), "commodity")
    found = F.regexp_extract_all("commodity", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    words = cut_lineage(
        texts.where("code <> ''").distinct()
        .select("code", F.explode(found).alias("word")).select("code", F.lower("word").alias("word")).distinct()
    )
    rarity = words.groupBy("word").agg(F.count("*").alias("codes"))
    codes = cut_lineage(
        words.join(rarity, "word").groupBy("code")
        .agg(F.sort_array(F.collect_list(F.struct("codes", "word")))["word"].alias("words"))
    )
    sets = cut_lineage(codes.groupBy("words").agg(F.min("code").alias("id")))
    members = codes.join(sets, "words").select("id", "code")
    pairs = similar_sets(sets, threshold).unionByName(
        sets.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("similarity"))
    )
    ends = pairs.join(members.toDF("a", "first"), "a").join(members.toDF("b", "second"), "b")
    return ends.where((F.col("a") != F.col("b")) | (F.col("first") < F.col("second"))).select(
        F.least("first", "second").alias("code_a"), F.greatest("first", "second").alias("code_b"), "similarity"
    )


# DuckDB over ``trade_lines``: counts the shared words of every two codes.
NEAR_IDENTICAL_COMMODITIES_SQL = f"""WITH {sql_data_rows()},
w AS (SELECT DISTINCT t_comm_code AS code, lower(unnest(regexp_extract_all(commodity, '[\\p{{L}}\\p{{Nd}}]+'))) AS word
  FROM d WHERE t_comm_code <> ''),
n AS (SELECT code, count(*) AS words FROM w GROUP BY 1),
s AS (SELECT a.code AS code_a, b.code AS code_b, count(*) AS shared
  FROM w a JOIN w b ON a.word = b.word AND a.code < b.code GROUP BY 1, 2)
SELECT code_a, code_b, shared / (a.words + b.words - shared) AS similarity
FROM s JOIN n a ON a.code = code_a JOIN n b ON b.code = code_b
WHERE shared / (a.words + b.words - shared) >= 0.75"""
