"""The operators of this package applied to the tables of a folder.

Each function takes (spark, tables_dir), reads whole tables from Parquet files
named after them, and returns one row per document, page, piece or result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.checksums import ids_crc32
from tradelens.llm.embedding_duplicates import embedding_groups
from tradelens.llm.html_text import extract_main_text
from tradelens.llm.mixing import count_words, mix_sources
from tradelens.llm.near_duplicates import near_duplicate_groups
from tradelens.llm.nearest import build_index, nearest_neighbours
from tradelens.llm.packing import pack_documents
from tradelens.llm.quality_classifier import fit_quality_model
from tradelens.llm.quality_rules import fails, policy_rules, policy_verdicts, write_ledger
from tradelens.llm.token_files import read_token_files, write_token_files
from tradelens.llm.url_filter import judge_urls
from tradelens.llm.warc import read_archives, write_archives
from tradelens.plans.lineage import cut_lineage, new_folder

END_ID = 2
# Documents scored below this are rejected.
KEPT_SCORE = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id"):
    """Whether a document's label is kept from training, to measure accuracy."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of good quality, learnt from the labels not held out."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(~held_out())
    model = fit_quality_model(docs.select("doc_id", "text"), labels)
    return docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEPT_SCORE).cast("int")
    )


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ledger of all documents and judge them by the strict policy from it."""
    path = new_folder(spark, "rule-ledgers")
    write_ledger(_table(spark, tables_dir, "documents"), path)
    return policy_verdicts(spark.read.parquet(path), "strict").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(F.col("failed_rules"), policy_rules("base")).alias("base_failed"),
        "kept", "failed_rules", "only_rule", "only_rule_docs",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens: one row per piece."""
    pieces = pack_documents(
        _table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), END_ID
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to ORC files and summarise what the files hold."""
    path = new_folder(spark, "token-files")
    write_token_files(
        _table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens",
        ids_crc32(F.col("ids")).alias("ids_crc32"),
    )


URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its url: the longest rule decides, else its host's reputation.

    The last number in a page's url is the id of the document it shows, whose
    label says whether the page was a good one.
    """
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    number = F.expr(r"try_cast(regexp_extract(url, '/(\\d+)(?:\\.html|/)?(?:[?#].*)?$', 1) AS bigint)")
    labels = _table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    outcomes = pages.select("url", number.alias("doc_id")).join(labels, "doc_id")
    return judge_urls(pages, outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix with weights 1, 2, 3 by source."""
    docs = _table(spark, tables_dir, "documents")
    sizes = cut_lineage(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    return mix_sources(sizes).select("doc_id", "size", "mix.source_size", "mix.target", "mix.taken")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives that store equal payloads once, and list what they hold."""
    path = new_folder(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).select(
        F.col("key").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("bigint").alias("refers_to"), "url",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    texts = extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    index = build_index(_table(spark, tables_dir, "embeddings"))
    return nearest_neighbours(index, F.col("id") % 20 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates, its group, and whether it stays for the group."""
    groups = embedding_groups(_table(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
