"""Streaming jobs equal their batch counterparts across restarts.

The feed rows are invented for the tests. Each test lands part of the
feed as Parquet files, runs the stream over them one file per micro-batch,
lands the rest and reruns with the same output folder (a restart), then
compares the result with the batch job over the whole feed.
"""

from __future__ import annotations

import datetime as dt
import os

from tests.compare import assert_same_rows
from tests.conftest import trade_table
from tradelens.operators import counts, measures, records
from tradelens.streaming import jobs as streams

T0 = dt.datetime(2024, 3, 1, 10, 0)


def _feed():
    """Four small feed files: headers, dirt, a repeated row, a late file."""
    files = []
    for i in range(4):
        name = f"landing/feed-{i}.csv"
        landed = T0 + dt.timedelta(hours=3 * i)
        if i == 2:
            landed = T0 - dt.timedelta(days=3)
        if i == 3:
            landed = T0 + dt.timedelta(days=2)
        lines = [
            "Country or Area;Year;Comm Code;Commodity;Flow;Trade (USD);Weight (kg);Unit;Qty;Cat",
            f"Brazil;2016;0101{i};Coffee;Export;{100 + i};5;kg;{i + 1};01_a",
            f" Brazil ;2015;01010;Coffee;Import;{50 * (i + 1)};5;kg;7;01_a",
            f"Chile;2016;0202{i % 2};Grapes;Export;{10 * i}.5;5;kg;0042;02_b",
            "Peru;2016;03030;Wheat;Export;NaN;5;kg;3;03_c",
            "Peru;2016;03030;Wheat;Export;7;5;kg;3;",
            "",
            'Togo;2014;04040;"Sheep; live";Export;9;5;kg;1;04_d',
            f"Togo;{2013 + i};04040;Sheep;Re-Export;{i}e2;5;kg;2;04_d;;",
        ]
        offset = 0
        for line in lines:
            files.append((name, offset, line, landed))
            offset += len(line.encode("utf-8")) + 1
    # A copy of one row, as when a file is ingested twice.
    files.append(files[1])
    return files


def _land(spark, folder, rows):
    trade_table(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _split(rows):
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r[0], []).append(r)
    return list(by_file.values())


def _run_twice(spark, scratch_dir, job, rows):
    feed = os.path.join(scratch_dir, "feed")
    out = os.path.join(scratch_dir, "out")
    parts = _split(rows)
    for part in parts[:2]:
        _land(spark, feed, part)
    job(spark, feed, out, max_files_per_trigger=1)
    for part in parts[2:]:
        _land(spark, feed, part)
    return job(spark, feed, out, max_files_per_trigger=1)


def _same(got, expected):
    assert_same_rows(got.collect(), got.columns, expected.collect(), expected.columns)


def test_transactions_per_year(spark, scratch_dir):
    rows = _feed()
    got = _run_twice(spark, scratch_dir, streams.stream_transactions_per_year, rows)
    _same(got, counts.transactions_per_year(trade_table(spark, rows)))


def test_country_counts_upsert(spark, scratch_dir):
    rows = _feed()
    got = _run_twice(spark, scratch_dir, streams.stream_country_counts_upsert, rows)
    _same(got, counts.transactions_per_country(trade_table(spark, rows)))


def test_price_extremes_quarantine_bad_prices(spark, scratch_dir):
    rows = _feed()
    bad = ("landing/feed-9.csv", 0, "Chile;2016;1;x;Export;n/a;5;kg;1;02_b", T0)
    got = _run_twice(
        spark, scratch_dir, streams.stream_price_extremes_per_year_country, rows + [bad]
    )
    _same(got, measures.price_extremes_per_year_country(trade_table(spark, rows)))
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "out", "price_quarantine"))
    assert [(r.source_file, r.price) for r in quarantine.collect()] == [("landing/feed-9.csv", "n/a")]


def test_dedupe(spark, scratch_dir):
    rows = _feed()
    got = _run_twice(spark, scratch_dir, streams.stream_dedupe_trade_lines, rows)
    assert got.count() == len(set((r[0], r[1]) for r in rows))
    _same(got, records.distinct_positions(trade_table(spark, rows)))


def test_latest_records(spark, scratch_dir):
    rows = _feed()
    got = _run_twice(spark, scratch_dir, streams.stream_latest_trade_records, rows)
    _same(got, records.latest_trade_records(trade_table(spark, rows)))


def test_rejected_line_quarantine(spark, scratch_dir):
    rows = _feed()
    got = _run_twice(spark, scratch_dir, streams.stream_rejected_line_quarantine, rows)
    _same(got, records.rejected_line_quarantine(trade_table(spark, rows)))


def test_hourly_counts_close_after_watermark(spark, scratch_dir):
    rows = _feed()
    got = _run_twice(spark, scratch_dir, streams.stream_hourly_landing_counts, rows)
    hours = {r.hour_start: r.data_rows for r in got.collect()}
    # Five data rows per file, plus the copied row in the first file. The
    # late file (three days early) arrives behind the watermark and is
    # dropped; the last file's hour is within a day of the newest landing
    # and stays open.
    assert hours == {T0: 6, T0 + dt.timedelta(hours=3): 5}


def test_landed_files_ingest_from_a_folder(spark, scratch_dir):
    import gzip
    import io
    import zipfile

    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    out = os.path.join(scratch_dir, "out")

    def land(name, data):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("data/m.csv", "z1\r\nz2")
    land("a.csv", b"\xef\xbb\xbfh\r\na1\ra2\n")
    land("b.zip", buf.getvalue())
    query, _ = streams.landed_files_ingest_query(
        streams.raw_file_stream(spark, folder, max_files_per_trigger=1), out
    )
    query.awaitTermination()
    land("c.csv.gz", gzip.compress(b"c1\n"))
    land("d.zip", b"PK\x03\x04 truncated")
    query, sink = streams.landed_files_ingest_query(
        streams.raw_file_stream(spark, folder, max_files_per_trigger=1), out
    )
    query.awaitTermination()
    rows = spark.read.parquet(sink).collect()
    lines_ = sorted(
        (os.path.basename(r.path), r.member, r.line_no, r.value) for r in rows if r.route == "lines"
    )
    assert lines_ == [
        ("a.csv", None, 1, "h"), ("a.csv", None, 2, "a1"), ("a.csv", None, 3, "a2"),
        ("b.zip", "data/m.csv", 1, "z1"), ("b.zip", "data/m.csv", 2, "z2"),
        ("c.csv.gz", None, 1, "c1"),
    ]
    bad = [os.path.basename(r.path) for r in rows if r.route == "quarantine"]
    assert bad == ["d.zip"]
