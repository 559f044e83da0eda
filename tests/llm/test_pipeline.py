"""Each step of the corpus pipeline, and all of them together, on made-up documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS, words

CLEAN = [words(120, k) for k in range(60)]
# Made up as bad examples: words that end in runs of signs.
NOISY = [" ".join(f"{w}!!!" for w in words(120, 500 + k).split()) for k in range(60)]


@pytest.fixture
def corpus(spark, documents, scratch_dir):
    """The folder of a corpus: clean texts from 0, noisy ones from 60, a copy, then odd ones."""
    docs = documents(CLEAN + NOISY + [CLEAN[3]] + ODD_TEXTS)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(k, int(k < 60)) for k in range(120)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def ids(docs):
    return sorted(row["doc_id"] for row in docs.select("doc_id").collect())


def test_steps_keep_clean_documents_and_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    ruled = corpus_pipeline.quality_rules(spark, docs, corpus)
    assert ids(ruled) == list(range(121))
    good = corpus_pipeline.quality_classifier(spark, ruled, corpus)
    assert ids(good) == [*range(60), 120]
    single = corpus_pipeline.near_duplicates(spark, good, corpus)
    assert len(ids(single)) == 60 and set(range(60)) - set(ids(single)) <= {3}
    mixed = corpus_pipeline.source_mixing(spark, single, corpus)
    assert set(ids(mixed)) == set(ids(single))
    for kept in (ruled, good, single, mixed):
        assert kept.columns == docs.columns


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_all_steps_together(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    tokens = {}
    for piece in pieces:
        tokens[piece["doc_id"]] = tokens.get(piece["doc_id"], 0) + piece["length"]
    assert len(tokens) == 60 and max(tokens) <= 120
    assert all(tokens[piece["doc_id"]] == piece["doc_tokens"] for piece in pieces)


def test_an_empty_corpus_passes_through_every_step_but_the_last(spark, corpus, documents):
    docs = documents([])
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, corpus)
        assert docs.count() == 0
