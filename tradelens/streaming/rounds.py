"""Delivery rounds: landed files grouped by the pauses between them.

Files arrive in any order, and one that arrives late can extend a round or join
two. The stream therefore keeps no rounds but sums of files per stretch of
time, each as long as the pause. Files of one stretch always share a round, and
sums can be added in any order. The rounds follow from them whenever they are
read, and take as little work as there are stretches, however many files there
are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.plans.snapshots import SnapshotTable
from tradelens.streaming.jobs import _paths, _run, landed_file_stream

PAUSE_DAYS = 3.0
_DAY = 86_400_000_000  # microseconds
_SUMS = "stretch bigint, first_at timestamp, last_at timestamp, files bigint, bytes bigint"


def _added(sums: DataFrame) -> DataFrame:
    return sums.groupBy("stretch").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.sum("files").alias("files"), F.sum("bytes").alias("bytes"),
    )


def sums_per_stretch(files: DataFrame, pause_days: float = PAUSE_DAYS) -> DataFrame:
    """First and last time, number and bytes of files per stretch of time.

    Files without a modification time are left out; a null length counts as 0.
    """
    at = F.col("modification_time")
    stretch = F.floor(F.unix_micros(at) / F.lit(round(pause_days * _DAY)))
    return _added(
        files.where(at.isNotNull()).select(
            stretch.alias("stretch"), at.alias("first_at"), at.alias("last_at"),
            F.lit(1).cast("bigint").alias("files"), F.coalesce("length", F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


def rounds_from_sums(sums: DataFrame, pause_days: float = PAUSE_DAYS) -> DataFrame:
    """Each round's first_at, last_at, files and bytes."""
    in_time = Window.orderBy("stretch")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_time))
    opens = F.coalesce(pause > round(pause_days * _DAY), F.lit(True)).cast("int")
    numbered = sums.withColumn("opens", opens).withColumn("round", F.sum("opens").over(in_time))
    return _added(numbered.drop("stretch").withColumnRenamed("round", "stretch")).drop("stretch")


def delivery_rounds_query(
    files: DataFrame, out_dir: str, pause_days: float = PAUSE_DAYS, once: bool = True
):
    """Start the stream: (running query, table of sums). Each batch is added exactly once."""
    table_dir, checkpoint = _paths(out_dir, "delivery_rounds")
    table = SnapshotTable(files.sparkSession, table_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = table.read(_SUMS).unionByName(sums_per_stretch(batch, pause_days))
        table.commit(_added(sums).coalesce(1), batch_id)

    writer = (
        files.select("modification_time", "length")
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(), table


def stream_delivery_rounds(
    spark: SparkSession, source: str, out_dir: str, pause_days: float = PAUSE_DAYS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in the files available now and return the rounds of all files so far."""
    files = landed_file_stream(spark, source, max_files_per_trigger)
    query, table = delivery_rounds_query(files, out_dir, pause_days)
    _run(query)
    return rounds_from_sums(table.read(_SUMS), pause_days)


# Reference SQL (DuckDB, over a ``landed_files`` view).
DELIVERY_ROUNDS_SQL = """WITH paused AS (
  SELECT modification_time AT TIME ZONE 'UTC' AS landed, length,
    modification_time - lag(modification_time) OVER (ORDER BY modification_time) > INTERVAL 3 DAYS AS opens
  FROM landed_files),
numbered AS (SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (ORDER BY landed) AS round FROM paused)
SELECT min(landed) AS first_at, max(landed) AS last_at, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes
FROM numbered GROUP BY round"""
