"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and
returns the documents it keeps, with the columns it was given; the last one
returns the pieces of the packed sequences. ``run`` applies them to a folder's
``documents`` table and writes the result of each step before the next reads
it, so a step that fails can be run again from its input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.mixing import mixed_documents
from tradelens.llm.near_duplicates import without_near_duplicates
from tradelens.llm.packing import pack_documents
from tradelens.llm.quality_classifier import add_quality_score, fit_quality_model
from tradelens.llm.quality_rules import fails, policy_rules, rule_ledger
from tradelens.llm.queries import END_ID, KEPT_SCORE, held_out
from tradelens.plans.lineage import cut_lineage


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    ledger = rule_ledger(docs)
    failed = ledger[ledger.columns[-1]]["failed_rules"]
    return ledger.where(~fails(failed, policy_rules("strict"))).select(docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a model of the labelled ones finds good.

    The model learns from the raw documents, as the rules have already taken
    most bad examples out of ``docs``.
    """
    raw = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    scored = add_quality_score(docs, fit_quality_model(raw, labels))
    return scored.where(scored[scored.columns[-1]] >= KEPT_SCORE).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of words, repeating the documents of small sources."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, END_ID).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
