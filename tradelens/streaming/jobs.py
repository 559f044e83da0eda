"""Streaming versions of the trade-line jobs (Structured Streaming).

Every job reads new rows from a folder (or glob) of trade-line Parquet
files, or of landed files, keeps its progress in a checkpoint folder and
writes to sinks under an output folder. Rerunning a job with the same
output folder resumes where it stopped: Spark's checkpoint replays an
unfinished micro-batch with the same rows, and every sink here either is
Spark's exactly-once file sink or merges idempotently.

Each ``*_query`` function starts the stream and returns the running
query; each job function of the same name without the suffix runs it until
the input available now is consumed and returns the result table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradelens.functions.numbers import java_double
from tradelens.functions.text import jtrim
from tradelens.operators.measures import extremes_with_amounts
from tradelens.operators.records import keyed_versions
from tradelens.plans.curate import STATE_SCHEMA, merge_current_state
from tradelens.plans.snapshots import SnapshotTable
from tradelens.sources.archives import decode_landed_files
from tradelens.sources.fields import data_rows, field_count, is_header, rejection_reason
from tradelens.sources.lines import LANDED_FILES_SCHEMA, TRADE_LINES_SCHEMA

POSITION = ["source_file", "byte_offset"]


def _parquet_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(ch in source for ch in "*?[{"):
        reader = reader.option("basePath", os.path.dirname(source.rstrip("/")))
    return reader.parquet(source)


def trade_line_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New trade-line rows from a folder or glob of Parquet files."""
    return _parquet_stream(spark, source, TRADE_LINES_SCHEMA, max_files_per_trigger)


def landed_file_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New landed files from a folder or glob of landed-files Parquet tables."""
    return _parquet_stream(spark, source, LANDED_FILES_SCHEMA, max_files_per_trigger)


def raw_file_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New files landing in ``folder``, read as bytes in the landed-files layout."""
    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("modificationTime", T.TimestampType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]
    )
    reader = spark.readStream.format("binaryFile").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def _paths(out_dir: str, name: str) -> tuple[str, str]:
    base = out_dir.rstrip("/")
    return f"{base}/{name}", f"{base}/_checkpoints/{name}"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk (RocksDB) rather than in memory."""
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STORE, before)


# Per-year counts kept in Spark's state store.


def transactions_per_year_query(stream: DataFrame, out_dir: str, once: bool = True):
    """Running per-year counts; each micro-batch replaces the changed years in a snapshot table."""
    rows = data_rows(stream, fields=("year",))
    years = rows.select(jtrim("year").alias("year")).where(F.col("year") != "")
    counts = years.groupBy("year").agg(F.count(F.lit(1)).alias("transactions"))
    table_dir, checkpoint = _paths(out_dir, "transactions_per_year")
    table = SnapshotTable(stream.sparkSession, table_dir)
    schema = T.StructType(
        [T.StructField("year", T.StringType()), T.StructField("transactions", T.LongType())]
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = table.read(schema)
        kept = current.join(batch.select("year"), "year", "left_anti")
        table.commit(kept.unionByName(batch.select("year", "transactions")), batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(), table, schema


def stream_transactions_per_year(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    query, table, schema = transactions_per_year_query(
        trade_line_stream(spark, source, max_files_per_trigger), out_dir
    )
    _run(query)
    return table.read(schema)


# Per-country counts merged by the job itself, replay-safe by batch id.


def country_counts_upsert_query(stream: DataFrame, out_dir: str, once: bool = True):
    """Add each micro-batch's per-country counts into a target table, once per batch."""
    table_dir, checkpoint = _paths(out_dir, "country_counts")
    table = SnapshotTable(stream.sparkSession, table_dir)
    schema = T.StructType(
        [T.StructField("country", T.StringType()), T.StructField("transactions", T.LongType())]
    )
    rows = data_rows(stream, fields=("country",))
    countries = rows.select(jtrim("country").alias("country")).where(F.col("country") != "")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            return
        added = batch.groupBy("country").agg(F.count(F.lit(1)).alias("transactions"))
        merged = (
            table.read(schema)
            .unionByName(added)
            .groupBy("country")
            .agg(F.sum("transactions").alias("transactions"))
        )
        table.commit(merged, batch_id)

    writer = countries.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(), table, schema


def stream_country_counts_upsert(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    query, table, schema = country_counts_upsert_query(
        trade_line_stream(spark, source, max_files_per_trigger), out_dir
    )
    _run(query)
    return table.read(schema)


# Price extremes in the state store, unparsable prices to a file sink.

EXTREMES_SCHEMA = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("min_amount", T.StringType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("max_amount", T.StringType()),
    ]
)


def price_extremes_queries(stream: DataFrame, out_dir: str, once: bool = True):
    """Two queries over one source: running extremes, and quarantined unparsable prices."""
    rows = data_rows(stream, keep=POSITION, fields=("country", "year", "price", "amount"))
    present = rows.select(
        *POSITION,
        jtrim("year").alias("year"),
        jtrim("country").alias("country"),
        jtrim("price").alias("price_text"),
        jtrim("amount").alias("amount"),
    ).where((F.col("price_text") != "") & (F.col("amount") != ""))
    parsed = present.withColumn("price", java_double("price_text"))
    good = parsed.where(F.col("price").isNotNull())
    bad = parsed.where(F.col("price").isNull()).select(
        *POSITION, "year", "country", F.col("price_text").alias("price"), "amount"
    )
    extremes = extremes_with_amounts(good, ["year", "country"], legacy=False)
    table_dir, checkpoint = _paths(out_dir, "price_extremes")
    quarantine_dir, quarantine_checkpoint = _paths(out_dir, "price_quarantine")
    table = SnapshotTable(stream.sparkSession, table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = table.read(EXTREMES_SCHEMA)
        kept = current.join(batch.select("year", "country"), ["year", "country"], "left_anti")
        table.commit(kept.unionByName(batch.select(*EXTREMES_SCHEMA.names)), batch_id)

    main = (
        extremes.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    side = (
        bad.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", quarantine_checkpoint)
    )
    if once:
        main = main.trigger(availableNow=True)
        side = side.trigger(availableNow=True)
    return main.start(), side.start(), table, quarantine_dir


def stream_price_extremes_per_year_country(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    main, side, table, _ = price_extremes_queries(
        trade_line_stream(spark, source, max_files_per_trigger), out_dir
    )
    _run(main)
    _run(side)
    return table.read(EXTREMES_SCHEMA)


# Exactly-once pass-through of physical lines.


def dedupe_query(stream: DataFrame, out_dir: str, once: bool = True):
    """Each (source_file, byte_offset) once, into an exactly-once Parquet sink.

    The state store remembers every position seen; rows can arrive any
    time later, so no watermark bounds it, and it is kept on disk.
    """
    unique = stream.dropDuplicates(POSITION).select(*POSITION, "value", "landed_at")
    sink, checkpoint = _paths(out_dir, "lines")
    writer = (
        unique.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    with large_state(stream.sparkSession):
        return writer.start(), sink


def stream_dedupe_trade_lines(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    query, sink = dedupe_query(trade_line_stream(spark, source, max_files_per_trigger), out_dir)
    _run(query)
    return spark.read.schema(TRADE_LINES_SCHEMA).parquet(sink).select(
        *POSITION, "value", "landed_at"
    )


# Landed files of every format into lines.

INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("route", T.StringType()),
    ]
)


def landed_files_ingest_query(files: DataFrame, out_dir: str, once: bool = True):
    """Decode new files into lines; unreadable files go to ``route=quarantine``.

    The file source logs which files each micro-batch took, and the Parquet
    sink commits each batch once, so every file is decoded into the sink
    exactly once across restarts.
    """
    decoded = decode_landed_files(files)
    routed = decoded.withColumn(
        "route", F.when(F.col("error").isNull(), F.lit("lines")).otherwise(F.lit("quarantine"))
    )
    sink, checkpoint = _paths(out_dir, "landed_lines")
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(), sink


def stream_landed_files_ingest(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    query, sink = landed_files_ingest_query(
        landed_file_stream(spark, source, max_files_per_trigger), out_dir
    )
    _run(query)
    ingested = spark.read.schema(INGESTED_SCHEMA).parquet(sink)
    return ingested.where(F.col("route") == "lines").select("path", "member", "line_no", "value")


def ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files the ingest job could not read, with the error."""
    sink, _ = _paths(out_dir, "landed_lines")
    ingested = spark.read.schema(INGESTED_SCHEMA).parquet(sink)
    return ingested.where(F.col("route") == "quarantine").select("path", "error")


# Current state of trade records, merged per micro-batch.


def latest_records_query(stream: DataFrame, out_dir: str, once: bool = True):
    """Merge each micro-batch into the current-state table; late rows never win."""
    versions = keyed_versions(stream)
    table_dir, checkpoint = _paths(out_dir, "latest_records")
    table = SnapshotTable(stream.sparkSession, table_dir)
    schema = STATE_SCHEMA

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            return
        merge_current_state(table, batch, batch_id)

    writer = versions.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(), table, schema


def stream_latest_trade_records(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    query, table, schema = latest_records_query(
        trade_line_stream(spark, source, max_files_per_trigger), out_dir
    )
    _run(query)
    return table.read(schema)


# Routing malformed lines aside.

ROUTED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("fields", T.IntegerType()),
        T.StructField("route", T.StringType()),
    ]
)


def rejected_line_quarantine_query(stream: DataFrame, out_dir: str, once: bool = True):
    """Data rows to ``route=data``, rejected rows with a reason to ``route=quarantine``."""
    reason = rejection_reason("value")
    fields = F.when(is_header("value"), F.lit(None).cast("int")).otherwise(
        field_count("value").cast("int")
    )
    routed = stream.select(
        *POSITION, "value", "landed_at", reason.alias("reason"), fields.alias("fields")
    ).withColumn(
        "route", F.when(F.col("reason").isNull(), F.lit("data")).otherwise(F.lit("quarantine"))
    )
    sink, checkpoint = _paths(out_dir, "routed_lines")
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(), sink


def stream_rejected_line_quarantine(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    query, sink = rejected_line_quarantine_query(
        trade_line_stream(spark, source, max_files_per_trigger), out_dir
    )
    _run(query)
    routed = spark.read.schema(ROUTED_SCHEMA).parquet(sink)
    return routed.where(F.col("route") == "quarantine").select(
        *POSITION, "value", "reason", "fields"
    )


# Hourly landing counts closed by a watermark.


def hourly_landing_counts_query(
    stream: DataFrame, out_dir: str, delay: str = "1 day", once: bool = True
):
    """Data rows per landing hour; an hour closes once the watermark passes it.

    Rows landing more than ``delay`` behind the newest landing time seen
    are dropped by the watermark instead of reopening a closed hour.
    """
    rows = data_rows(stream, keep=["landed_at"], fields=())
    counts = (
        rows.withWatermark("landed_at", delay)
        .groupBy(F.window("landed_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("data_rows"))
        .select(
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "data_rows",
        )
    )
    sink, checkpoint = _paths(out_dir, "hourly_counts")
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(), sink


def stream_hourly_landing_counts(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    query, sink = hourly_landing_counts_query(
        trade_line_stream(spark, source, max_files_per_trigger), out_dir
    )
    _run(query)
    schema = T.StructType(
        [
            T.StructField("hour_start", T.TimestampType()),
            T.StructField("hour_end", T.TimestampType()),
            T.StructField("data_rows", T.LongType()),
        ]
    )
    return spark.read.schema(schema).parquet(sink)
