"""Small tables of documents for the tests of text preparation.

All texts and pages in these tests are made up.
"""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, numbered from 0."""

    def build(texts, sources=None, first=0):
        rows = [
            (first + k, text, "en", sources[k] if sources else "web", len(text or ""))
            for k, text in enumerate(texts)
        ]
        return spark.createDataFrame(rows, DOCUMENT)

    return build


def words(count, seed, vocabulary=5000):
    """A text of so many random words."""
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(vocabulary)}" for _ in range(count))


# A null, texts without words, very short ones, other white space and
# characters outside the basic plane.
ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "x y \U0001f600  z\x1cq\n\n", "a a a a a a"]
