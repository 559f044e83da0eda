"""Batch jobs that read feed text and write text reports.

Each report job reads lines from a file, folder or glob (any codec Spark
recognizes by extension), computes one result and writes it as sorted
``key<TAB>value`` lines to a folder that must not exist yet. The three-report
job writes three folders from one pass and can be resumed after a stop.

Run from the command line::

    python -m tradelens.plans.jobs per-year <input> <output>
    python -m tradelens.plans.jobs three-reports <input> <country> <year> <category>
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import counts, measures
from tradelens.plans import reports
from tradelens.plans.lineage import cut_lineage
from tradelens.sources.archives import decode_landed_files
from tradelens.sources.lines import read_lines

REPORT_JOBS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "country-count": lambda lines: reports.render_counts(
        counts.country_transaction_count(lines), "country"
    ),
    "per-year": lambda lines: reports.render_counts(counts.transactions_per_year(lines), "year"),
    "per-category": lambda lines: reports.render_counts(
        counts.transactions_per_category(lines), "category"
    ),
    "per-raw-category": lambda lines: reports.render_counts(
        counts.transactions_per_raw_category(lines), "category"
    ),
    "average-price": lambda lines: reports.render_means(
        measures.average_price_per_year(lines), "year", "avg_price"
    ),
    "average-export-amount": lambda lines: reports.render_means(
        measures.average_export_amount_per_year(lines), "year", "avg_amount"
    ),
    "price-range": lambda lines: reports.price_range_text_report(
        measures.price_range_for_country_year(lines)
    ),
    "price-extremes": lambda lines: reports.price_extremes_text_report(
        measures.price_extremes_per_year_country(lines)
    ),
    # The same two reports with the legacy seed values for groups without a
    # positive or finite price.
    "price-range-legacy": lambda lines: reports.price_range_text_report(
        measures.price_range_for_country_year(lines, legacy_extremes=True)
    ),
    "price-extremes-legacy": lambda lines: reports.price_extremes_text_report(
        measures.price_extremes_per_year_country(lines, legacy_extremes=True)
    ),
}

REPORTS = ("country", "year", "category")
SUCCESS_MARKER = "_SUCCESS"


def run_report(spark: SparkSession, job: str, input_path: str, output_path: str) -> None:
    """Run one report job from ``REPORT_JOBS`` and write its folder.

    The report (one line per key) is computed before the output folder is
    opened, so a job that fails, such as on an unparsable quantity, leaves
    no folder behind.
    """
    rendered = REPORT_JOBS[job](read_lines(spark, input_path)).persist()
    try:
        rendered.count()
        reports.write_lines(rendered, output_path)
    finally:
        rendered.unpersist()


def _write_three(result: DataFrame, folders: dict[str, str]) -> None:
    for report in REPORTS:
        if report not in folders:
            continue
        part = result.where(F.col("report") == report).select("key", "transactions")
        reports.write_count_report(part, "key", folders[report])


def three_count_reports_job(
    spark: SparkSession,
    input_path: str,
    country_dir: str,
    year_dir: str,
    category_dir: str,
    country: str = "Brazil",
) -> None:
    """Country count, per-year and per-category counts from one scan, three folders.

    Folders are written in the order country, year, category; an existing
    folder stops the job there and leaves the earlier folders in place. The
    one-row-per-key result is cached, so the three writes reuse one pass.
    """
    result = counts.three_count_reports(read_lines(spark, input_path), country).persist()
    try:
        result.count()
        _write_three(result, {"country": country_dir, "year": year_dir, "category": category_dir})
    finally:
        result.unpersist()


class _Folders:
    def __init__(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._Path(path)))

    def complete(self, path: str) -> bool:
        """True when Spark's success marker, written after every line, is there."""
        return bool(self._fs(path).exists(self._Path(f"{path.rstrip('/')}/{SUCCESS_MARKER}")))

    def set_aside(self, path: str) -> str:
        """Move an incomplete folder to a new sibling name, keeping its files."""
        target = f"{path.rstrip('/')}.incomplete-{uuid.uuid4().hex}"
        if not self._fs(path).rename(self._Path(path), self._Path(target)):
            raise OSError(f"cannot set aside incomplete report folder {path}")
        return target


def resume_three_count_reports(
    spark: SparkSession,
    input_path: str,
    country_dir: str,
    year_dir: str,
    category_dir: str,
    country: str = "Brazil",
) -> dict[str, str]:
    """Complete an interrupted three-report run.

    Folders holding the success marker are left untouched. A folder without
    it is moved aside to ``<folder>.incomplete-<id>`` (nothing is deleted)
    and rewritten, as is a missing folder. Returns what happened to each
    report: 'kept', 'written' or 'rewritten'.
    """
    folders = _Folders(spark)
    wanted = {"country": country_dir, "year": year_dir, "category": category_dir}
    todo: dict[str, str] = {}
    outcome: dict[str, str] = {}
    for report, path in wanted.items():
        if folders.complete(path):
            outcome[report] = "kept"
            continue
        if folders.exists(path):
            folders.set_aside(path)
            outcome[report] = "rewritten"
        else:
            outcome[report] = "written"
        todo[report] = path
    if todo:
        result = counts.three_count_reports(read_lines(spark, input_path), country).persist()
        try:
            result.count()
            _write_three(result, todo)
        finally:
            result.unpersist()
    return outcome


def write_count_reports(
    result: DataFrame, country_dir: str, year_dir: str, category_dir: str
) -> None:
    """Write (report, key, transactions) rows as one ``key<TAB>count`` folder per report."""
    _write_three(result, dict(zip(REPORTS, (country_dir, year_dir, category_dir))))


def read_count_reports(
    spark: SparkSession, country_dir: str, year_dir: str, category_dir: str
) -> DataFrame:
    """The three written report folders as (report, key, transactions) rows."""
    parts = []
    for report, path in zip(REPORTS, (country_dir, year_dir, category_dir)):
        text = spark.read.text(path)
        parts.append(
            text.select(
                F.lit(report).alias("report"),
                F.regexp_extract("value", r"^(.*)\t[^\t]*$", 1).alias("key"),
                F.regexp_extract("value", r"\t([^\t]*)$", 1).cast("bigint").alias("transactions"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def landed_files_count_reports(
    spark: SparkSession, files: DataFrame, out_dir: str, country: str = "Brazil"
) -> DataFrame:
    """From landed files of every format to three report folders, in one run.

    Writes ``country``, ``year`` and ``category`` under ``out_dir``, and the
    files that can't be read to their end under ``unreadable``. Returns the
    reports as (report, key, transactions) rows.
    """
    folders = [f"{out_dir.rstrip('/')}/{name}" for name in REPORTS]
    decoded = cut_lineage(decode_landed_files(files))
    decoded.where("error IS NOT NULL").select("path", "error").write.mode("errorifexists").json(
        f"{out_dir.rstrip('/')}/unreadable"
    )
    lines = decoded.where("error IS NULL").select("value")
    write_count_reports(cut_lineage(counts.three_count_reports(lines, country)), *folders)
    return read_count_reports(spark, *folders)


USAGE = (
    "usage: python -m tradelens.plans.jobs three-reports <input> <country> <year> <category>\n"
    "       python -m tradelens.plans.jobs resume-three-reports <input> <country> <year> "
    "<category>\n"
    f"       python -m tradelens.plans.jobs {{{'|'.join(REPORT_JOBS)}}} <input> <output>"
)


def main(argv: list[str], spark: SparkSession | None = None) -> int:
    """Command-line entry: 0 on success, 1 on a failed job, 2 on a usage error."""
    if not argv:
        print(USAGE, file=sys.stderr)
        return 2
    job, args = argv[0], argv[1:]
    three = job in ("three-reports", "resume-three-reports")
    if (three and len(args) != 4) or (not three and (job not in REPORT_JOBS or len(args) != 2)):
        print(USAGE, file=sys.stderr)
        return 2
    session = spark or SparkSession.builder.appName(f"tradelens {job}").getOrCreate()
    try:
        if job == "three-reports":
            three_count_reports_job(session, *args)
        elif job == "resume-three-reports":
            resume_three_count_reports(session, *args)
        else:
            run_report(session, job, *args)
    except Exception as exc:  # report and exit non-zero, as a batch job should
        print(f"{job} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
