"""Fingerprints, candidate keys and groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.conftest import ODD_TEXTS, words
from tradelens.llm.components import connected_components
from tradelens.llm.golay import BITS, CHECK_BITS, Decoder, remainders
from tradelens.llm.near_duplicates import (
    fingerprint,
    near_duplicate_groups,
    near_pairs,
    without_near_duplicates,
)


def plain_fingerprint(text):
    """Bit by bit, as the definition says."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(found[k : k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition():
    for text in [*ODD_TEXTS, "ÀB C d e", words(300, 1)]:
        assert fingerprint(text, 3) == plain_fingerprint(text), text


def test_every_word_is_near_one_codeword_and_at_most_five_more():
    decoder = Decoder()
    values = np.random.default_rng(1).integers(0, 1 << BITS, 300)
    codewords = np.arange(1 << BITS)
    codewords = codewords[remainders(codewords) == 0]
    assert len(codewords) == 4096
    for value, found in zip(values, decoder.within_four(values)):
        distances = np.bitwise_count(codewords ^ value)
        assert (distances <= 3).sum() == 1
        assert found[0] == codewords[distances <= 3][0] >> CHECK_BITS
        assert set(found[found >= 0]) == set(codewords[distances <= 4] >> CHECK_BITS)


def test_near_pairs_are_all_pairs_within_two_bits(spark):
    chosen = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        base = chosen.getrandbits(64)
        values.add(base)
        for _ in range(12):
            flips = chosen.sample(range(64), chosen.randrange(1, 5))
            values.add(base ^ sum(1 << b for b in flips))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    found = {(row["a"], row["b"]) for row in near_pairs(table).collect()}
    expected = {
        (a, b)
        for k, a in enumerate(signed) for b in signed[k + 1 :]
        if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2
    }
    assert len(expected) > 100
    assert found == expected
    with pytest.raises(ValueError):
        near_pairs(table, 3)


def test_components_of_chains_stars_and_cycles(spark):
    links = [(k, k + 1) for k in range(100, 140)]  # a chain
    links += [(500, k) for k in range(501, 560)]  # a star
    links += [(3, 2), (2, 1), (1, 3), (7, 7)]  # a cycle, and a loop of one node
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    roots = {row["node"]: row["root"] for row in found}
    assert len(roots) == len(found)
    expected = {k: 100 for k in range(100, 141)} | {k: 500 for k in range(500, 560)}
    assert roots == expected | {1: 1, 2: 1, 3: 1}


def test_copies_and_small_edits_are_grouped(documents):
    base = words(400, 5)
    texts = [words(50, 6), base, base.upper(), base, *ODD_TEXTS]
    groups = {row["doc_id"]: row["component_id"] for row in near_duplicate_groups(documents(texts)).collect()}
    # Null, empty and blank texts share the fingerprint of no words.
    assert [groups[k] for k in range(7)] == [0, 1, 1, 1, 4, 4, 4]
    assert len(groups) == len(texts)
    kept = without_near_duplicates(documents(texts))
    assert kept.columns == documents(texts).columns
    assert {row["doc_id"] for row in kept.collect()} == set(groups.values())


def test_repeated_rows_and_empty_tables(documents):
    docs = documents(["a b c d"]).unionByName(documents(["a b c d"]))
    assert near_duplicate_groups(docs).count() == 2
    assert without_near_duplicates(docs).count() == 1
    assert near_duplicate_groups(documents([])).count() == 0


def test_different_texts_stay_without_keys_and_under_repeated_keys(spark):
    texts = [words(60, seed) for seed in range(20, 32)]
    rows = [(None, text) for text in texts[:6]] + [(None, texts[0])]  # one copy
    rows += [(7, text) for text in texts[6:10]]
    # The copies of key 3's text go, not the other texts under their keys.
    rows += [(3, texts[10]), (7, texts[10]), (None, texts[10]), (9, texts[10]), (9, texts[11])]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    expected = [(None, text) for text in texts[:6]] + [(7, text) for text in texts[6:10]]
    expected += [(3, texts[10]), (9, texts[11])]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
