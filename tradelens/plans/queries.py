"""Every query as a function of (spark, tables_dir).

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``:
``trade_lines`` (the landed feed lines), ``landed_files`` (raw landed
files) and ``report_requests``. Each function reads what it needs and
returns the result DataFrame without running it, so callers can show,
write or explain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import (
    analytics,
    communities,
    counts,
    measures,
    models,
    records,
    requests,
    sampling,
    similarity,
    sketches,
    vintages,
)
from tradelens.plans import curate, jobs, reports
from tradelens.plans.lineage import cut_lineage, new_folder
from tradelens.sources import archives, compaction
from tradelens.streaming import jobs as streams
from tradelens.streaming import rounds


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "trade_lines")


def _values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_lines(spark, tables_dir).select("value")


# The classic report jobs.


def country_transaction_count(spark, tables_dir):
    return counts.country_transaction_count(_values(spark, tables_dir))


def transactions_per_year(spark, tables_dir):
    return counts.transactions_per_year(_values(spark, tables_dir))


def transactions_per_category(spark, tables_dir):
    return counts.transactions_per_category(_values(spark, tables_dir))


def transactions_per_raw_category(spark, tables_dir):
    return counts.transactions_per_raw_category(_values(spark, tables_dir))


def average_price_per_year(spark, tables_dir):
    return measures.average_price_per_year(_values(spark, tables_dir))


def average_export_amount_per_year(spark, tables_dir):
    return measures.average_export_amount_per_year(_values(spark, tables_dir))


def price_range_for_country_year(spark, tables_dir):
    return measures.price_range_for_country_year(_values(spark, tables_dir))


def price_extremes_per_year_country(spark, tables_dir):
    return measures.price_extremes_per_year_country(_values(spark, tables_dir))


def price_extremes_legacy(spark, tables_dir):
    return measures.price_extremes_legacy(_values(spark, tables_dir))


def price_extremes_text_report(spark, tables_dir):
    extremes = measures.price_extremes_per_year_country(_values(spark, tables_dir))
    return reports.price_extremes_text_report(extremes)


def price_extremes_per_year_country_text_files(spark, tables_dir, out_dir=None):
    """Write the extremes report to a new folder of text files and read it back in order."""
    target = f"{_run_dir(spark, 'extremes-report', out_dir)}/report"
    reports.write_lines(price_extremes_text_report(spark, tables_dir), target)
    return reports.read_report_files(spark, target)


def price_range_text_report(spark, tables_dir):
    price_range = measures.price_range_for_country_year(_values(spark, tables_dir))
    return reports.price_range_text_report(price_range)


def three_count_reports(spark, tables_dir):
    return counts.three_count_reports(_values(spark, tables_dir))


# Counts and measures over every key.


def transactions_per_country(spark, tables_dir):
    return counts.transactions_per_country(_values(spark, tables_dir))


def average_price_per_country_year(spark, tables_dir):
    return measures.average_price_per_country_year(_values(spark, tables_dir))


def average_amount_per_country_year_flow(spark, tables_dir):
    return measures.average_amount_per_country_year_flow(_values(spark, tables_dir))


def price_range_per_country_year(spark, tables_dir):
    return measures.price_range_per_country_year(_values(spark, tables_dir))


def flow_counts_per_country_year(spark, tables_dir):
    return counts.flow_counts_per_country_year(_values(spark, tables_dir))


def three_count_reports_all_countries(spark, tables_dir, out_dir=None):
    """Write a report folder each for countries, years and categories, and read them back."""
    target = _run_dir(spark, "all-countries", out_dir)
    folders = [f"{target}/{name}" for name in jobs.REPORTS]
    result = counts.three_count_reports_all_countries(_values(spark, tables_dir))
    jobs.write_count_reports(cut_lineage(result), *folders)
    return jobs.read_count_reports(spark, *folders)


def distinct_commodities_per_country(spark, tables_dir):
    return counts.distinct_commodities_per_country(_values(spark, tables_dir))


def commodity_category_conflicts(spark, tables_dir):
    return counts.commodity_category_conflicts(_values(spark, tables_dir))


def country_year_summary(spark, tables_dir):
    return measures.country_year_summary(_values(spark, tables_dir))


# Stored report requests.


def request_transaction_counts(spark, tables_dir):
    return requests.request_transaction_counts(
        _values(spark, tables_dir), table(spark, tables_dir, "report_requests")
    )


def request_price_ranges(spark, tables_dir):
    return requests.request_price_ranges(
        _values(spark, tables_dir), table(spark, tables_dir, "report_requests")
    )


def request_average_prices(spark, tables_dir):
    return requests.request_average_prices(
        _values(spark, tables_dir), table(spark, tables_dir, "report_requests")
    )


def request_totals_as_known(spark, tables_dir):
    return requests.request_totals_as_known(
        trade_lines(spark, tables_dir), table(spark, tables_dir, "report_requests")
    )


# Analytics over countries, years and commodities.


def trade_balance_per_country_year(spark, tables_dir):
    return analytics.trade_balance_per_country_year(_values(spark, tables_dir))


def year_over_year_export_change(spark, tables_dir):
    return analytics.year_over_year_export_change(_values(spark, tables_dir))


def cumulative_exports_per_country(spark, tables_dir):
    return analytics.cumulative_exports_per_country(_values(spark, tables_dir))


def country_export_rank_per_year(spark, tables_dir):
    return analytics.country_export_rank_per_year(_values(spark, tables_dir))


def top_categories_per_country(spark, tables_dir):
    return analytics.top_categories_per_country(_values(spark, tables_dir))


def category_share_per_country(spark, tables_dir):
    return analytics.category_share_per_country(_values(spark, tables_dir))


def unit_value_per_commodity_year(spark, tables_dir):
    return analytics.unit_value_per_commodity_year(_values(spark, tables_dir))


def unit_value_outliers(spark, tables_dir):
    return analytics.unit_value_outliers(trade_lines(spark, tables_dir))


def median_price_per_country_year(spark, tables_dir):
    return analytics.median_price_per_country_year(_values(spark, tables_dir))


def chained_unit_value_index(spark, tables_dir):
    return analytics.chained_unit_value_index(_values(spark, tables_dir))


def country_year_coverage(spark, tables_dir):
    return analytics.country_year_coverage(_values(spark, tables_dir))


def price_histogram_per_category(spark, tables_dir):
    return analytics.price_histogram_per_category(_values(spark, tables_dir))


def country_year_flow_cube(spark, tables_dir):
    return analytics.country_year_flow_cube(_values(spark, tables_dir))


# Records with their positions.


def split_trade_fields(spark, tables_dir):
    return records.split_trade_fields(trade_lines(spark, tables_dir))


def rejected_line_quarantine(spark, tables_dir, out_dir=None):
    """Write every rejected row, repeats included, to a quarantine table and read it back."""
    target = f"{_run_dir(spark, 'rejected', out_dir)}/quarantine"
    rejected = records.rejected_line_quarantine(trade_lines(spark, tables_dir))
    rejected.write.mode("errorifexists").parquet(target)
    return spark.read.schema(rejected.schema).parquet(target)


def parse_trade_measures(spark, tables_dir):
    return records.parse_trade_measures(trade_lines(spark, tables_dir))


def duplicate_trade_lines(spark, tables_dir):
    return records.duplicate_trade_lines(trade_lines(spark, tables_dir))


def latest_trade_records(spark, tables_dir):
    return records.latest_trade_records(trade_lines(spark, tables_dir))


def file_quality_report(spark, tables_dir):
    return records.file_quality_report(trade_lines(spark, tables_dir))


def top_priced_rows_per_year(spark, tables_dir):
    return records.top_priced_rows_per_year(trade_lines(spark, tables_dir))


def stratified_sample_per_year(spark, tables_dir):
    return records.stratified_sample_per_year(trade_lines(spark, tables_dir))


# Sketches and robust statistics.


def approx_distinct_commodities_per_country(spark, tables_dir):
    return sketches.approx_distinct_commodities_per_country(_values(spark, tables_dir))


def approx_price_quantiles_per_year(spark, tables_dir):
    return sketches.approx_price_quantiles_per_year(_values(spark, tables_dir))


def category_heavy_hitters(spark, tables_dir):
    return sketches.category_heavy_hitters(_values(spark, tables_dir))


def country_spelling_variants(spark, tables_dir):
    return sketches.country_spelling_variants(_values(spark, tables_dir))


def sigma_clipped_mean_price(spark, tables_dir):
    return sketches.sigma_clipped_mean_price(_values(spark, tables_dir))


# Landed files and archives.


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "landed_files")


def read_zip_trade_lines(spark, tables_dir):
    return archives.zip_lines(landed_files(spark, tables_dir))


def read_tar_trade_lines(spark, tables_dir):
    return archives.tar_lines(landed_files(spark, tables_dir))


def load_landed_text_files(spark, tables_dir):
    return archives.text_file_lines(landed_files(spark, tables_dir))


def landed_archive_inventory(spark, tables_dir):
    return archives.archive_inventory(landed_files(spark, tables_dir))


def landed_files_count_reports(spark, tables_dir, out_dir=None):
    target = _run_dir(spark, "landed-reports", out_dir)
    return jobs.landed_files_count_reports(spark, landed_files(spark, tables_dir), target)


def near_identical_commodities(spark, tables_dir):
    return similarity.near_identical_commodities(_values(spark, tables_dir))


def revealed_comparative_advantage(spark, tables_dir):
    return analytics.revealed_comparative_advantage(_values(spark, tables_dir))


def export_fitness_and_complexity(spark, tables_dir):
    return analytics.export_fitness_and_complexity(_values(spark, tables_dir))


def category_communities(spark, tables_dir):
    return communities.category_communities(_values(spark, tables_dir))


def trade_record_history(spark, tables_dir):
    return records.trade_record_history(trade_lines(spark, tables_dir))


def year_value_vintages(spark, tables_dir):
    return vintages.year_value_vintages(trade_lines(spark, tables_dir))


def weighted_trade_sample(spark, tables_dir, k=10_000, seed=42):
    return sampling.weighted_trade_sample(trade_lines(spark, tables_dir), k, seed)


# Streaming jobs. They stream the trade-lines (or landed-files) table of
# ``tables_dir`` and keep checkpoints and sinks in a fresh folder under the
# session's shared checkpoint folder, unless ``out_dir`` is given.


def _run_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or new_folder(spark, f"runs/{name}")


def _table_glob(tables_dir: str, name: str) -> str:
    # A file stream reads a folder or a glob; the bracket makes the table
    # file a one-file glob.
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def stream_transactions_per_year(spark, tables_dir, out_dir=None):
    return streams.stream_transactions_per_year(
        spark, _table_glob(tables_dir, "trade_lines"), _run_dir(spark, "per_year", out_dir)
    )


def stream_country_counts_upsert(spark, tables_dir, out_dir=None):
    return streams.stream_country_counts_upsert(
        spark, _table_glob(tables_dir, "trade_lines"), _run_dir(spark, "per_country", out_dir)
    )


def stream_price_extremes_per_year_country(spark, tables_dir, out_dir=None):
    return streams.stream_price_extremes_per_year_country(
        spark, _table_glob(tables_dir, "trade_lines"), _run_dir(spark, "extremes", out_dir)
    )


def stream_dedupe_trade_lines(spark, tables_dir, out_dir=None):
    return streams.stream_dedupe_trade_lines(
        spark, _table_glob(tables_dir, "trade_lines"), _run_dir(spark, "dedupe", out_dir)
    )


def stream_landed_files_ingest(spark, tables_dir, out_dir=None):
    return streams.stream_landed_files_ingest(
        spark, _table_glob(tables_dir, "landed_files"), _run_dir(spark, "ingest", out_dir)
    )


def stream_latest_trade_records(spark, tables_dir, out_dir=None):
    return streams.stream_latest_trade_records(
        spark, _table_glob(tables_dir, "trade_lines"), _run_dir(spark, "latest", out_dir)
    )


def stream_rejected_line_quarantine(spark, tables_dir, out_dir=None):
    return streams.stream_rejected_line_quarantine(
        spark, _table_glob(tables_dir, "trade_lines"), _run_dir(spark, "quarantine", out_dir)
    )


def stream_hourly_landing_counts(spark, tables_dir, out_dir=None):
    return streams.stream_hourly_landing_counts(
        spark, _table_glob(tables_dir, "trade_lines"), _run_dir(spark, "hourly", out_dir)
    )


def stream_delivery_rounds(spark, tables_dir, out_dir=None):
    return rounds.stream_delivery_rounds(
        spark, _table_glob(tables_dir, "landed_files"), _run_dir(spark, "rounds", out_dir)
    )


# Jobs that write tables or files. Outputs go to a fresh folder under the
# session's shared checkpoint folder unless ``out_dir`` is given.


def curate_trade_table(spark, tables_dir, out_dir=None):
    target = _run_dir(spark, "curated", out_dir)
    curate.curate_trade_table(spark, trade_lines(spark, tables_dir), target)
    return curate.read_curated(spark, target)


# Compacted text files hold about so many bytes.
TEXT_FILE_BYTES = 256 << 20


def compact_trade_text(spark, tables_dir, out_dir=None, num_files=None, separator=None):
    """Compact the plain feed files, which are those ending in ``.csv``, into files of a useful size."""
    target = _run_dir(spark, "compacted", out_dir)
    plain = landed_files(spark, tables_dir).where(F.col("path").endswith(".csv"))
    if num_files is None:
        size = plain.agg(F.sum("length")).first()[0] or 0
        num_files = max(1, -(-size // TEXT_FILE_BYTES))
    return compaction.compact_text_files(plain, f"{target}/text", num_files, separator)


# Models.


def category_from_code_classifier(spark, tables_dir):
    predictions, _ = models.category_from_code_classifier(trade_lines(spark, tables_dir))
    return predictions


def category_classifier_accuracy(spark, tables_dir):
    _, accuracy = models.category_from_code_classifier(trade_lines(spark, tables_dir))
    return accuracy


def country_trade_profile_clusters(spark, tables_dir):
    return models.country_trade_profile_clusters(_values(spark, tables_dir))


def price_anomaly_scores(spark, tables_dir):
    return models.price_anomaly_scores(trade_lines(spark, tables_dir))


def missing_amount_imputation(spark, tables_dir):
    return models.missing_amount_imputation(trade_lines(spark, tables_dir))


def export_value_forecast(spark, tables_dir):
    return models.export_value_forecast(_values(spark, tables_dir))
