"""Approximate and robust statistics against brute-force answers.

Exact answers are computed in Python from the same table; the Spark jobs
must stay within their stated error bounds, or match exactly where exact.
"""

from __future__ import annotations

import math
import os
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir, lines
from tradelens.operators import records, sketches
from tradelens.plans import queries as catalog


def _tables():
    return os.path.join(data_dir(), "sf0.01")


def _java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def _data_rows(values):
    for v in values:
        if v.startswith("Country"):
            continue
        f = v.rstrip(";").split(";")
        if len(f) == 10 and v.rstrip(";") != "":
            yield f


def _values(spark):
    return [r.value for r in catalog.trade_lines(spark, _tables()).select("value").collect()]


def test_approx_distinct_within_bounds(spark):
    exact = defaultdict(set)
    for f in _data_rows(_values(spark)):
        c = _java_trim(f[0])
        if c:
            code = _java_trim(f[2])
            exact[c]
            if code:
                exact[c].add(code)
    got = {r.country: r.approx_codes for r in catalog.approx_distinct_commodities_per_country(
        spark, _tables()).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[c] - len(s)) / max(1, len(s)) for c, s in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.9 * len(errors)
    assert all(got[c] == 0 for c, s in exact.items() if not s)


def _java_double(text):
    import re

    t = _java_trim(text)
    if re.fullmatch(r"[+-]?NaN", t):
        return math.nan
    if re.fullmatch(r"[+-]?Infinity", t):
        return -math.inf if t.startswith("-") else math.inf
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?", t):
        return float(t.rstrip("fFdD"))
    return None


def test_approx_quantiles_within_rank_error(spark):
    per_year = defaultdict(list)
    for f in _data_rows(_values(spark)):
        y, p = _java_trim(f[1]), _java_double(f[5])
        if y and p is not None and math.isfinite(p):
            per_year[y].append(p)
    got = {r.year: r for r in catalog.approx_price_quantiles_per_year(spark, _tables()).collect()}
    assert set(got) == set(per_year)
    for y, prices in per_year.items():
        prices.sort()
        n = len(prices)
        assert got[y].n_prices == n
        for q, v in ((0.5, got[y].p50), (0.9, got[y].p90), (0.99, got[y].p99)):
            lo = prices.index(v) + 1
            hi = n - prices[::-1].index(v)
            target = q * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack, (y, q)


def test_heavy_hitters_exact_threshold(spark):
    cats = Counter(
        _java_trim(f[9]) for f in _data_rows(_values(spark)) if _java_trim(f[9])
    )
    n = sum(cats.values())
    got = {r.category: r.est_transactions for r in catalog.category_heavy_hitters(
        spark, _tables()).collect()}
    assert got == {c: k for c, k in cats.items() if k >= 0.02 * n}


def test_stratified_sample_bounds_and_reproducibility(spark):
    table = catalog.trade_lines(spark, _tables())
    a = records.stratified_sample_per_year(table, 0.01, seed=7)
    b = records.stratified_sample_per_year(table.repartition(5), 0.01, seed=7)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert len({(r[0], r[1]) for r in rows_a}) == len(rows_a)
    strata = Counter()
    positions = set()
    for r in table.collect():
        v = r.value
        if (r.source_file, r.byte_offset) in positions:
            continue
        if list(_data_rows([v])):
            positions.add((r.source_file, r.byte_offset))
            strata[_java_trim(v.rstrip(";").split(";")[1])] += 1
    kept = Counter(r[2] for r in rows_a)
    for year, n in strata.items():
        assert abs(kept[year] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, year


def test_spelling_variants_fold(spark):
    # Invented spellings of two countries.
    values = [
        "Brazil;2016;1;x;Export;1;1;kg;1;c",
        "BRAZIL;2016;1;x;Export;1;1;kg;1;c",
        " Brazil ;2016;1;x;Export;1;1;kg;1;c",
        '"Brazil";2016;1;x;Export;1;1;kg;1;c',
        "Brazıl;2016;1;x;Export;1;1;kg;1;c",
        "Chile;2016;1;x;Export;1;1;kg;1;c",
        "Chile;2015;1;x;Export;1;1;kg;1;c",
    ]
    got = sorted(tuple(r) for r in sketches.country_spelling_variants(lines(spark, values)).collect())
    assert got == [
        ("brazil", " Brazil ", 1),
        ("brazil", '"Brazil"', 1),
        ("brazil", "BRAZIL", 1),
        ("brazil", "Brazil", 1),
    ]


def _clip(prices):
    kept = list(prices)
    passes = 0
    while True:
        passes += 1
        m = statistics.fmean(kept)
        s = statistics.pstdev(kept)
        keep = [p for p in kept if abs(p - m) <= 3 * s]
        if len(keep) == len(kept):
            return m, s, len(kept), passes
        kept = keep


def test_sigma_clipping_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    values = []
    groups = {
        "A": [float(x) for x in rng.normal(100, 5, 60)] + [1000.0, 5000.0],
        "B": [5.0],
        "C": [1.0, 1.0, 1.0],
    }
    for code, prices in groups.items():
        for p in prices:
            values.append(f"X;2016;{code};x;Export;{p!r};1;kg;1;c")
    got = {r.comm_code: r for r in sketches.sigma_clipped_mean_price(lines(spark, values)).collect()}
    for code, prices in groups.items():
        m, s, n, passes = _clip(prices)
        r = got[code]
        assert math.isclose(r.mean, m, rel_tol=1e-9) and math.isclose(r.std, s, abs_tol=1e-9)
        assert (r.n_kept, r.n_removed, r.iterations) == (n, len(prices) - n, passes)


def test_sigma_clipping_keeps_identical_prices(spark):
    # Three equal prices whose floating mean is not exactly the price.
    values = [f"X;2016;D;x;Export;0.1;1;kg;1;c" for _ in range(3)]
    row = sketches.sigma_clipped_mean_price(lines(spark, values)).collect()[0]
    assert (row.n_kept, row.n_removed, row.iterations, row.std) == (3, 0, 1, 0.0)


def test_sigma_clipping_looks_once_at_groups_without_outliers(spark, monkeypatch):
    written, write = [], sketches.cut_lineage
    monkeypatch.setattr(
        sketches, "cut_lineage", lambda df: written.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df)
    )
    values = [f"A;2016;{k % 3};x;Export;{k};1;kg;1;c" for k in range(30)]
    got = sketches.sigma_clipped_mean_price(lines(spark, values)).collect()
    assert [(r.n_kept, r.n_removed, r.iterations) for r in got] == [(10, 0, 1)] * 3
    assert written and not any("Join" in plan for plan in written)


def test_sigma_clipping_of_many_prices_equals_that_of_few(spark, monkeypatch):
    values = [f"A;2016;{k % 2};x;Export;{1.3 ** (k % 60)};1;kg;1;c" for k in range(600)]
    few = sorted(sketches.sigma_clipped_mean_price(lines(spark, values)).collect())
    monkeypatch.setattr(sketches, "MANY_PRICES", 0)
    many = sorted(sketches.sigma_clipped_mean_price(lines(spark, values)).collect())
    assert [r.iterations for r in few] == [r.iterations for r in many] and few[0].iterations > 5
    assert [(r.n_kept, r.n_removed) for r in few] == [(r.n_kept, r.n_removed) for r in many]
    assert [r.mean for r in many] == pytest.approx([r.mean for r in few])


def test_sigma_clipping_of_one_large_group_takes_several_rounds(spark):
    rng = np.random.default_rng(5)
    prices = [float(x) for x in rng.normal(50, 3, 300)] + [400.0, 900.0, 5000.0]
    values = [f"X;2016;E;x;Export;{p!r};1;kg;1;c" for p in prices]
    row = sketches.sigma_clipped_mean_price(lines(spark, values).repartition(6)).collect()[0]
    m, s, n, passes = _clip(prices)
    assert math.isclose(row.mean, m, rel_tol=1e-9) and math.isclose(row.std, s, rel_tol=1e-9)
    assert (row.n_kept, row.n_removed, row.iterations) == (n, len(prices) - n, passes)


def test_spelling_variants_fold_each_character_alone(spark):
    # Invented names: a capital sigma at the end of a word folds like any other.
    values = [f"{name};2016;1;x;Export;1;1;kg;1;c" for name in ("\u039f\u03a3", "\u03bf\u03c3")]
    got = sketches.country_spelling_variants(lines(spark, values)).collect()
    assert {r.folded for r in got} == {"\u03bf\u03c3"} and len(got) == 2
