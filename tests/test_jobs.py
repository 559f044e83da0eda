"""Report jobs, resumable three-report runs, curated table and current-state merges.

All feed lines here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import re

import pytest

from tests.compare import assert_same_rows
from tests.conftest import trade_table
from tradelens.operators import counts, records
from tradelens.plans import curate, jobs

CLEAN = [
    "Country;Year;F2;F3;Flow;Price;F6;F7;Amount;Category",
    "Brazil;2016;01;Sheep, live;Export;100;50;items;10;animals",
    "Brazil;2016;09;Coffee;Export;300;80;kg;30;coffee",
    "Brazil;2016;10;Wheat;Import;50;20;kg;5;cereals",
    "Brazil;2015;09;Coffee;Export;20000000;900;kg;7;coffee",
    "Brazil;2015;10;Wheat;Re-Export;40;10;kg;3;cereals",
    "Chile;2016;08;Grapes;Export;70.5;30;kg;2;fruit",
    "Chile;2016;10;Wheat;Import;10;5;kg;9;cereals",
    "Côte d'Ivoire;2015;09;Coffee;Export;25;5;kg;1;coffee",
]


def _text_files(folder, parts):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        with open(os.path.join(folder, f"part-{i}.csv"), "w", encoding="utf-8") as f:
            f.write("\n".join(part) + "\n")
    return folder


def _report(folder):
    out = []
    for name in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(name, encoding="utf-8") as f:
            out.extend(line.rstrip("\n") for line in f)
    return out


def test_report_jobs_write_sorted_lines(spark, scratch_dir):
    src = _text_files(os.path.join(scratch_dir, "in"), [CLEAN[:4], [CLEAN[0]] + CLEAN[4:]])
    out = os.path.join(scratch_dir, "per-year")
    jobs.run_report(spark, "per-year", src, out)
    assert _report(out) == ["2015\t3", "2016\t5"]
    extremes = os.path.join(scratch_dir, "extremes")
    jobs.run_report(spark, "price-extremes", src, extremes)
    assert _report(extremes)[0] == (
        "2015;Brazil\tMinPrice: 40.0 (Amount: 3), MaxPrice: 2.0E7 (Amount: 7)"
    )
    with pytest.raises(Exception):
        jobs.run_report(spark, "per-year", src, out)


def test_command_line_usage(spark):
    assert jobs.main([], spark) == 2
    assert jobs.main(["three-reports", "in", "a", "b"], spark) == 2
    assert jobs.main(["per-year", "in"], spark) == 2
    assert jobs.main(["no-such-job", "in", "out"], spark) == 2


def test_three_reports_stop_at_first_existing_folder(spark, scratch_dir):
    src = _text_files(os.path.join(scratch_dir, "in"), [CLEAN])
    country, year, category = (os.path.join(scratch_dir, n) for n in ("c", "y", "k"))
    os.makedirs(year)
    assert jobs.main(["three-reports", src, country, year, category], spark) == 1
    assert _report(country) == ["Brazil\t5"]
    assert not os.path.exists(category)


def test_resume_rewrites_only_incomplete_folders(spark, scratch_dir):
    src = _text_files(os.path.join(scratch_dir, "in"), [CLEAN])
    country, year, category = (os.path.join(scratch_dir, n) for n in ("c", "y", "k"))
    jobs.three_count_reports_job(spark, src, country, year, os.path.join(scratch_dir, "k0"))
    os.remove(os.path.join(year, "_SUCCESS"))
    before = {p: open(p, "rb").read() for p in glob.glob(os.path.join(country, "*"))}
    stamps = {p: os.stat(p).st_mtime_ns for p in before}
    outcome = jobs.resume_three_count_reports(spark, src, country, year, category)
    assert outcome == {"country": "kept", "year": "rewritten", "category": "written"}
    assert {p: open(p, "rb").read() for p in before} == before
    assert {p: os.stat(p).st_mtime_ns for p in before} == stamps
    assert os.path.exists(os.path.join(year, "_SUCCESS"))
    got = jobs.read_count_reports(spark, country, year, category)
    from tests.conftest import lines as make_lines

    expected = counts.three_count_reports(make_lines(spark, CLEAN))
    assert_same_rows(got.collect(), got.columns, expected.collect(), expected.columns)


T0 = dt.datetime(2024, 1, 1)


def _rows(file, landed, values):
    return [(file, i * 100, v, landed) for i, v in enumerate(values)]


def test_curated_runs_replace_only_their_years(spark, scratch_dir):
    target = os.path.join(scratch_dir, "curated")
    first = _rows("f1", T0, CLEAN[:4] + ["", "bad;line"])
    second = _rows("f2", T0, [CLEAN[0], "Peru;2016;1;x;Export;5;1;kg;1;c", "Peru;16;1;x;Export;5;1;kg;1;c"])
    curate.curate_trade_table(spark, trade_table(spark, first + first[:2]), target)
    curate.curate_trade_table(spark, trade_table(spark, second), target)
    got = curate.read_curated(spark, target)
    by_year = {}
    for r in got.collect():
        by_year.setdefault(r.year, []).append(r.country)
    # 2016 now holds only the second run's row; the NULL-year row of the
    # second run is added; the first run had no other years.
    assert set(by_year) == {None, 2016}
    assert by_year[2016] == ["Peru"]
    reasons = sorted(r.reason for r in curate.read_quarantine(spark, target).collect())
    assert reasons == ["empty", "header", "header", "width"]


def test_curated_years_of_other_runs_stay(spark, scratch_dir):
    target = os.path.join(scratch_dir, "curated")
    run1 = _rows("f1", T0, CLEAN)
    run2 = _rows("f2", T0, ["Peru;2016;1;x;Export;5;1;kg;1;c"])
    curate.curate_trade_table(spark, trade_table(spark, run1), target)
    curate.curate_trade_table(spark, trade_table(spark, run2), target)
    got = curate.read_curated(spark, target).collect()
    assert sorted((r.year, r.country) for r in got if r.year == 2015) == [
        (2015, "Brazil"), (2015, "Brazil"), (2015, "Côte d'Ivoire")
    ]
    assert [r.country for r in got if r.year == 2016] == ["Peru"]


def test_upsert_equals_current_state_whatever_the_split(spark, scratch_dir):
    key_row = "Brazil;2016;09;Coffee;Export;{p};80;kg;30;coffee"
    files = [
        _rows("a", T0 + dt.timedelta(days=2), [key_row.format(p=1), CLEAN[2]]),
        _rows("b", T0, [key_row.format(p=2), CLEAN[3]]),  # lands late: older than "a"
        _rows("c", T0 + dt.timedelta(days=2), [key_row.format(p=3)]),  # ties "a" on time
    ]
    all_rows = [r for f in files for r in f]
    target = os.path.join(scratch_dir, "current")
    curate.upsert_trade_lines(spark, trade_table(spark, files[0]), target)
    curate.upsert_trade_lines(spark, trade_table(spark, files[2] + files[1]), target)
    curate.upsert_trade_lines(spark, trade_table(spark, files[0]), target)  # a rerun
    got = curate.read_current_state(spark, target)
    expected = records.latest_trade_records(trade_table(spark, all_rows))
    assert_same_rows(got.collect(), got.columns, expected.collect(), expected.columns)
    winner = [r for r in got.collect() if r.comm_code == "09" and r.year == "2016"]
    assert [(w.source_file, w.price) for w in winner] == [("c", "3")]


def test_failing_report_leaves_no_folder(spark, scratch_dir):
    src = _text_files(
        os.path.join(scratch_dir, "in"), [["Brazil;2016;c;d;Export;1;w;u;1,5;A"]]
    )
    out = os.path.join(scratch_dir, "avg")
    assert jobs.main(["average-export-amount", src, out], spark) == 1
    assert not os.path.exists(out)
    ok = os.path.join(scratch_dir, "avg-price")
    assert jobs.main(["average-price", src, ok], spark) == 0
    assert _report(ok) == ["2016\t1.0"]


def test_file_quality_counts_each_outcome(spark):
    t = dt.datetime(2024, 5, 1)
    rows = [
        ("f", 0, "Country;Year;a;b;Flow;Price;W;U;Qty;Cat", t),
        ("f", 40, "Brazil;2016;1;x;Export;10;1;kg;1;c", t),
        ("f", 40, "Brazil;2016;1;x;Export;10;1;kg;1;c", t),  # the same line ingested twice
        ("f", 80, "", t),
        ("f", 81, "Brazil;2016;1;x;Export;10;1;kg;1;", t),  # nine fields
        ("f", 120, "Brazil;2016;1;x;Export;1,250;1;kg;n/a;c", t),
        ("f", 160, "Brazil;2016;1;x;Export;inf;1;kg;;\t", t),
        ("g", 0, "Chile;2016;1;x;Export;;1;kg;2; c", t),
    ]
    got = {r.source_file: r for r in records.file_quality_report(trade_table(spark, rows)).collect()}
    f = got["f"]
    assert (f.lines, f.repeated_rows, f.headers, f.empty, f.bad_width, f.data_rows) == (
        6, 1, 1, 1, 1, 3
    )
    assert (f.bad_price, f.bad_amount, f.blank_category) == (2, 1, 1)
    g = got["g"]
    assert (g.lines, g.data_rows, g.bad_price, g.bad_amount, g.blank_category) == (1, 1, 0, 0, 0)


def test_file_quality_tasks_grow_in_number_with_the_rows(spark, monkeypatch):
    table = trade_table(spark, [("a", k, "x", dt.datetime(2024, 1, 1)) for k in range(600)])
    monkeypatch.setattr(records, "POSITIONS_PER_TASK", 2)
    report = records.file_quality_report(table)
    assert re.search(r"hashpartitioning\(source_file#\d+, byte_offset#\w+, 301\)", report._jdf.queryExecution().toString())
    assert report.first().lines == 600


def test_duplicate_lines_count_positions_not_copies(spark):
    t = dt.datetime(2024, 5, 1)
    line = "Brazil;2016;1;x;Export;10;1;kg;1;c"
    rows = [
        ("a", 0, line, t),
        ("a", 0, line, t),  # a copy of the same position
        ("a", 50, line, t),
        ("b", 0, line, t + dt.timedelta(days=3)),
        ("b", 60, line + ";", t),  # other text: the trailing ';' counts
        ("c", 0, "Country;" + line, t),  # a header never counts
        ("c", 90, "Country;" + line, t),
    ]
    got = [tuple(r) for r in records.duplicate_trade_lines(trade_table(spark, rows)).collect()]
    assert got == [(line, 3, 2, t, t + dt.timedelta(days=3))]


def test_legacy_extremes_from_the_command_line(spark, scratch_dir):
    src = _text_files(
        os.path.join(scratch_dir, "in"),
        [["Chile;2016;c;d;Export;NaN;w;u;4;A", "Brazil;2016;c;d;Export;-5;w;u;2;A"]],
    )
    out = os.path.join(scratch_dir, "legacy")
    assert jobs.main(["price-extremes-legacy", src, out], spark) == 0
    assert _report(out) == [
        "2016;Brazil\tMinPrice: -5.0 (Amount: 2), MaxPrice: 4.9E-324 (Amount: )",
        "2016;Chile\tMinPrice: 1.7976931348623157E308 (Amount: ), MaxPrice: 4.9E-324 (Amount: )",
    ]
    rng = os.path.join(scratch_dir, "legacy-range")
    assert jobs.main(["price-range-legacy", src, rng], spark) == 0
    assert _report(rng) == [
        "Transação mais cara em 2016 no Brasil\t4.9E-324",
        "Transação mais barata em 2016 no Brasil\t-5.0",
    ]


def test_top_priced_rows_break_ties_by_position_and_drop_copies(spark):
    t = dt.datetime(2024, 5, 1)
    rows = [
        ("b", 10, "Peru;2016;1;x;Export;50;1;kg;1;c", t),
        ("a", 30, "Chile;2016;2;x;Export;50;1;kg;1;c", t),
        ("a", 30, "Chile;2016;2;x;Export;50;1;kg;1;c", t),  # a copy
        ("a", 20, "Togo;2016;3;x;Export;70;1;kg;1;c", t),
        ("a", 40, "Mali;2016;4;x;Export;Infinity;1;kg;1;c", t),  # not finite
        ("a", 50, "Fiji;2016;5;x;Export;10;1;kg;1;c", t),
        ("a", 60, "Fiji;2015;5;x;Export;1;1;kg;1;c", t),
    ]
    got = [
        (r.year, r.rank, r.price, r.country, r.source_file, r.byte_offset)
        for r in records.top_priced_rows_per_year(trade_table(spark, rows), k=3)
        .orderBy("year", "rank")
        .collect()
    ]
    assert got == [
        ("2015", 1, 1.0, "Fiji", "a", 60),
        ("2016", 1, 70.0, "Togo", "a", 20),
        ("2016", 2, 50.0, "Chile", "a", 30),
        ("2016", 3, 50.0, "Peru", "b", 10),
    ]
