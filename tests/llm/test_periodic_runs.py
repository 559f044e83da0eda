"""Runs of repeated words against a search that tries every period."""

from __future__ import annotations

import hashlib
import random

import pytest

from tests.llm.conftest import ODD_TEXTS, words
from tradelens.llm.periodic_runs import add_runs, run_report, text_runs


def all_runs(items, min_length=24):
    found = {}
    for period in range(1, len(items) // 3 + 1):
        start = 0
        while start + period < len(items):
            end = start
            while end + period < len(items) and items[end] == items[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_length, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(random_):
    """A sequence of few different words with much repetition, also inside repetition."""
    letters = "ab" if random_.random() < 0.5 else "aaaabc"
    inner = [random_.choice(letters) for _ in range(random_.randrange(1, 9))]
    piece = inner * random_.randrange(1, 12) + [random_.choice("abc")] * random_.randrange(3)
    text = [random_.choice("abx") for _ in range(random_.randrange(5))]
    text += piece * random_.randrange(1, 7)
    if random_.random() < 0.3:
        text[random_.randrange(len(text))] = "z"
    return text[:300]


@pytest.mark.parametrize("min_length", [3, 10, 24, 30])
def test_finds_exactly_the_runs_of_a_full_search(min_length):
    random_ = random.Random(min_length)
    texts = [repetitive(random_) for _ in range(400)]
    found = text_runs([" ".join(text) for text in texts], min_length)
    expected = [all_runs(text, min_length) for text in texts]
    assert [[tuple(run) for run in runs] for runs, _ in found] == expected
    assert sum(map(len, expected)) > 400


def test_a_text_keeps_the_first_period_of_each_run():
    loop = "one two three four " * 7
    (runs, collapsed), (none, same) = text_runs([f"before {loop}one after", "no  repetition\nhere"])
    assert runs.tolist() == [[1, 29, 4]]
    assert collapsed == "before one two three four after"
    assert not len(none) and same == "no repetition here"


def test_very_long_texts_are_searched_whole():
    phrase = words(100_000, 3)
    (runs, collapsed), = text_runs([" ".join([phrase] * 4)])
    assert runs.tolist() == [[0, 400_000, 100_000]]
    assert collapsed == phrase


def test_odd_texts_repeated_rows_and_clashing_names(spark, documents):
    loop = "a b " * 20
    docs = documents([*ODD_TEXTS, loop, loop]).withColumnRenamed("source", "repetition")
    found = add_runs(docs)
    assert found.columns == [*docs.columns, "repetition_"]
    rows = found.orderBy("doc_id").select("repetition_.*").collect()
    assert [len(row.runs) for row in rows] == [0] * len(ODD_TEXTS) + [1, 1]
    assert [row.collapsed for row in rows][:5] == ["", "", "", "one", "two words"]
    assert rows[-1] == rows[-2] and rows[-1].collapsed == "a b"
    assert add_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_most_periods(spark, documents):
    text = "a b c " * 8 + "x " + "d e " * 15 + "y " + "f g " * 15
    report = run_report(documents([text, None])).orderBy("doc_id").collect()
    assert report[0][:6] == (0, 3, 25, 30, 2, 15_000)
    lines = "0,24,3\n25,30,2\n56,30,2\n"
    assert report[0].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert report[0].collapsed_sha256 == hashlib.sha256(b"a b c x d e y f g").hexdigest()
    assert report[1][1:6] == (0, None, None, None, None)
    assert report[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
