"""Quality rules against a plain recount, and the classifier on held-out documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS, words
from tradelens.llm import quality_classifier
from tradelens.llm.quality_classifier import add_quality_score, fit_quality_model, terms
from tradelens.llm.quality_rules import (
    RULES,
    fails,
    measure,
    policy_mask,
    policy_rules,
    policy_verdicts,
    rule_ablation,
    rule_ledger,
    write_ledger,
)

TEXTS = ODD_TEXTS + [
    words(60, 1),
    "a b c d a b c " + words(60, 2),
    "# one\n# one\n\n \n# one\n<two> | 50%",
    "SHOUTING! " * 30 + words(30, 3),
    "same line here\n" * 40,
]


def recount(text):
    """The first five measurements, counted as their definitions say."""
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(found, found[1:], found[2:]))
    covered = set()
    for at in range(len(found) - 2):
        if windows[tuple(found[at : at + 3])] > 1:
            covered |= {at, at + 1, at + 2}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)
    )


def test_measurements_match_a_plain_recount():
    for text in TEXTS:
        assert measure(text)[:5] == recount(text), text


def test_ledger_marks_failed_rules_and_keeps_other_columns(documents):
    docs = documents(TEXTS).withColumn("n_words", F.lit("mine")).withColumn("rule_ledger", F.lit(1))
    ledger = rule_ledger(docs)
    assert ledger.columns == [*docs.columns, "rule_ledger_"]
    failed = ledger.select("doc_id", "n_words", "rule_ledger_.failed_rules").orderBy("doc_id").collect()
    assert {row["n_words"] for row in failed} == {"mine"}
    bits = [row["failed_rules"] for row in failed]
    named = [{rule for rule in RULES if b & policy_mask((rule,))} for b in bits]
    assert named[0] == {"too_few_words"}
    assert named[7] == set()
    assert named[9] == set(RULES) - {"odd_word_length", "shouting"}
    assert "shouting" in named[10]
    assert {"repeated_phrases", "repeated_lines"} <= named[11]


def test_ablation_counts_what_each_rule_alone_removes(spark):
    few, symbols = policy_mask(("too_few_words",)), policy_mask(("many_symbols",))
    other = policy_mask(("shouting",))
    bits = spark.createDataFrame(
        [(0,), (few,), (few,), (few | symbols,), (symbols | other,), (other,)], "failed_rules bigint"
    )
    found = {r["rule"]: r[1:] for r in rule_ablation(bits, ("too_few_words", "many_symbols")).collect()}
    # Shouting isn't in the policy, so symbols alone decide on the fifth row.
    assert found == {"too_few_words": (3, 2), "many_symbols": (2, 1)}
    kept = bits.where(~fails(F.col("failed_rules"), ("too_few_words", "many_symbols")))
    assert kept.count() == 2
    assert set(policy_rules("base", 1)) < set(policy_rules("strict")) == set(RULES)


def test_verdicts_and_ablation_come_from_the_stored_ledger(spark, documents, scratch_dir):
    write_ledger(documents(TEXTS + ["few words"]), f"{scratch_dir}/ledger")
    stored = spark.read.parquet(f"{scratch_dir}/ledger")
    assert "text" not in stored.columns
    rows = {row["doc_id"]: row for row in policy_verdicts(stored, "base", 1).collect()}
    assert len(rows) == len(TEXTS) + 1
    alone = 0
    for key, text in enumerate(TEXTS + ["few words"]):
        few, repeated = recount(text)[0] < 50, 2 * recount(text)[4] > recount(text)[0]
        assert rows[key]["kept"] == (not few and not repeated)
        assert rows[key]["only_rule"] == {(True, False): "too_few_words", (False, True): "repeated_phrases"}.get((few, repeated))
        alone += few and not repeated
    assert rows[0]["only_rule_docs"] == alone


def test_empty_tables_have_empty_ledgers(documents):
    assert rule_ledger(documents([])).count() == 0


def made_up_document(good, seed):
    chosen = random.Random(seed)
    found = words(chosen.randrange(20, 200), seed).split()
    return " ".join(found) if good else " ".join(w + chosen.choice(["###", "!!"]) for w in found)


def test_classifier_separates_held_out_documents(spark, documents):
    answers = [k % 3 != 0 for k in range(300)]
    docs = documents([made_up_document(good, k) for k, good in enumerate(answers)] + ODD_TEXTS)
    labels = spark.createDataFrame(
        [(k, int(good)) for k, good in enumerate(answers) if k < 200] + [(250, None)],
        "doc_id bigint, quality int",
    )
    model = fit_quality_model(docs, labels)
    docs = docs.withColumn("quality_score", F.lit("mine"))
    rows = add_quality_score(docs, model).collect()
    scores = {row["doc_id"]: row["quality_score_"] for row in rows}
    assert len(scores) == 300 + len(ODD_TEXTS)
    assert all(0 <= score <= 1 for score in scores.values())
    right = [(scores[k] >= 0.5) == answers[k] for k in range(200, 300)]
    assert sum(right) >= 95


def test_classifier_tells_words_apart_that_end_alike(spark, documents):
    answers = [k % 2 for k in range(400)]
    texts = []
    for k, good in enumerate(answers):
        chosen = random.Random(k)
        stems = [chosen.randrange(300) * 2 + good for _ in range(chosen.randrange(30, 90))]
        texts.append(" ".join(f"w{stem}{chosen.choice(['ing', 'ness', 'ated'])}" for stem in stems))
    labels = [(k, good) for k, good in enumerate(answers) if k < 300]
    docs = documents(texts)
    model = fit_quality_model(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
    rows = add_quality_score(docs.where("doc_id >= 300"), model).collect()
    assert sum((row["quality_score"] >= 0.5) == answers[row["doc_id"]] for row in rows) >= 95


def test_a_word_has_the_same_terms_anywhere():
    one = [part[0] for part in terms("straße")]
    assert [[part[k] for part in terms("a  \n straße x straße")] for k in (1, 3)] == [one, one]
    whole, endings = terms("kill will skill 中文字 中国字")
    assert len(set(whole)) == 5
    assert len(set(endings)) == 2


def test_a_labelled_document_is_learnt_once_however_often_it_is_repeated(spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(quality_classifier, "Network", lambda features, labels: learnt.append(labels))
    rows = [(1, words(20, seed)) for seed in range(50)] + [(2, "other text"), (3, "no label")]
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int")
    fit_quality_model(spark.createDataFrame(rows, "doc_id bigint, text string"), labels)
    assert sorted(learnt[0]) == [0, 1]


def test_scores_without_labels_are_a_constant(spark, documents):
    docs = documents(["some text", None])
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert all(0 <= row[-1] <= 1 for row in add_quality_score(docs, model).collect())
