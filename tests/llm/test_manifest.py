"""Manifests against trees of digests built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from tradelens.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]
ROW = "doc_id bigint, lang string, text string, level string, `key` int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root(digests):
    while len(digests) > 1:
        digests = [digest(*digests[k : k + 2]) for k in range(0, len(digests), 2)]
    return digests[0]


def siblings(digests, at):
    """The digests beside the path from a leaf to the root."""
    found = []
    while len(digests) > 1:
        found += digests[at ^ 1 : (at ^ 1) + 1]
        digests, at = [digest(*digests[k : k + 2]) for k in range(0, len(digests), 2)], at // 2
    return found


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0, leaf(*row[:3])), row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = [[key[2] for key, _ in sorted(groups[g], key=lambda item: item[0])] for g in order]
    roots = [root(own) for own in leaves]
    return sorted(
        (own[at], roots[g], root(roots), digest(*siblings(own, at), *siblings(roots, g)))
        for g, own in enumerate(leaves)
        for at in range(len(own))
    )


@pytest.fixture
def rows():
    """Groups of 1, 2, 5, 8 and 37 rows, with nulls, repeated rows and other columns' names."""
    rows = [(k, f"l{size}", f"text {k}", "x", k) for size in (1, 2, 5, 8, 37) for k in range(size)]
    rows += [(k, None, text, None, None) for k, text in enumerate(ODD_TEXTS)]
    return [*rows, (None, "l5", "no key", None, 1), (3, "l5", "same key", None, 1), rows[9], rows[9]]


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_roots_and_proofs(spark, scratch_dir, rows, levels, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    manifest.write_manifest(spark.createDataFrame(rows, ROW), f"{scratch_dir}/m", COLUMNS)
    proofs = manifest.read_proofs(spark, f"{scratch_dir}/m")
    found = proofs.select("leaf", "subroot", "root", manifest.proof_digest(F.col("proof")))
    assert sorted(map(tuple, found.collect())) == expected(rows)
    assert proofs.where(manifest.fold(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()


def test_a_changed_row_fails_its_proof(spark, scratch_dir, rows):
    docs = spark.createDataFrame(rows, ROW)
    changed = manifest.row_digest(F.col("doc_id"), F.col("lang"), F.concat("text", F.lit("!")))
    manifest.write_manifest(docs, f"{scratch_dir}/m", COLUMNS, keep=changed)
    proofs = manifest.read_proofs(spark, f"{scratch_dir}/m")
    right = proofs.where(manifest.fold(F.col("kept"), F.col("proof")) == F.col("root"))
    # A null text has no changed form.
    assert right.count() == 1


def test_one_row_and_none(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "en", "only", None, None)], ROW)
    manifest.write_manifest(docs, f"{scratch_dir}/one", COLUMNS)
    (row,) = manifest.read_proofs(spark, f"{scratch_dir}/one").collect()
    assert row.leaf == row.subroot == row.root == leaf(1, "en", "only") and row.proof == []
    manifest.write_manifest(docs.limit(0), f"{scratch_dir}/none", COLUMNS)
    assert manifest.read_proofs(spark, f"{scratch_dir}/none").count() == 0
