"""Report rendering and numbering across many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tradelens.plans import reports


def test_numbers_are_consecutive_in_order_across_partitions(spark):
    keys = [f"k{i:05d}" for i in range(10000)]
    random.Random(5).shuffle(keys)
    df = spark.createDataFrame([(k, f"line {k}") for k in keys], "sort_key string, line string")
    numbered = reports.number_lines(df.repartition(13))
    got = sorted((r.line_no, r.line) for r in numbered.collect())
    assert [n for n, _ in got] == list(range(1, 10001))
    assert [line for _, line in got] == [f"line k{i:05d}" for i in range(10000)]


def test_number_in_order_keeps_other_columns(spark):
    df = spark.range(0, 500, 1, 9).select((F.lit(1000) - F.col("id")).alias("v"), "id")
    got = reports.number_in_order(df, ["v"], "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 501))
    assert [r.v for r in got] == sorted(r.v for r in got)


def test_written_report_reads_back_in_order(spark, scratch_dir):
    import glob
    import os

    keys = [f"{i:05d}" for i in range(10000)]
    random.Random(9).shuffle(keys)
    counts = spark.createDataFrame([(k, len(k)) for k in keys], "year string, transactions bigint")
    out = os.path.join(scratch_dir, "report")
    reports.write_count_report(counts.repartition(11), "year", out, value="transactions")
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    lines = []
    for p in parts:
        with open(p, encoding="utf-8") as f:
            lines.extend(line.rstrip("\n") for line in f)
    assert lines == [f"{i:05d}\t5" for i in range(10000)]


def test_report_files_read_back_in_file_order(spark, scratch_dir):
    lines = spark.range(0, 1000, 1, 7).selectExpr("1000 - id AS line_no", "lpad(1000 - id, 4, '0') AS line")
    out = f"{scratch_dir}/report"
    reports.write_lines(lines, out, partitions=4)
    got = sorted((r.line_no, r.file_no, r.line) for r in reports.read_report_files(spark, out).collect())
    assert [(n, line) for n, _, line in got] == [(i, f"{i:04d}") for i in range(1, 1001)]
    files = [file_no for _, file_no, _ in got]
    assert files == sorted(files) and set(files) == set(range(max(files) + 1))
