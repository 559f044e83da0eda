"""Alerts on large price revisions, from a stream of landed trade lines.

Each micro-batch is joined with what is remembered of earlier ones: every record's
last price, for as long as another one may be compared with it, and rows that aren't
settled yet. Of rows that landed together only the last one by file and offset counts,
so a row is settled once the stream has moved past its landing time.

What is remembered and the new alerts are committed together under the batch's
number. So a batch that is repeated after a stop raises nothing twice, and batch
sizes don't matter.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import finite_double
from tradelens.operators.records import NATURAL_KEY, keyed_versions
from tradelens.plans.lineage import cut_lineage
from tradelens.plans.snapshots import SnapshotTable
from tradelens.sources.fields import sql_data_rows
from tradelens.streaming.jobs import _paths, _run, trade_line_stream

_KEY = ", ".join(f"{name} string" for name in NATURAL_KEY)
_REMEMBERED = f"{_KEY}, landed_at timestamp, source_file string, byte_offset bigint, price double"
ALERTS = f"{_KEY}, alert_at timestamp, price double, previous_at timestamp, previous_price double"
_MICROSECOND = timedelta(microseconds=1)


def _compared(rows: DataFrame) -> DataFrame:
    """One row per record and landing time, beside the record's previous price and its next time."""
    landed = rows.groupBy(*NATURAL_KEY, "landed_at").agg(
        F.max(F.struct("source_file", "byte_offset", "price")).alias("last")
    ).select(*NATURAL_KEY, "landed_at", "last.*")
    by_time = Window.partitionBy(*NATURAL_KEY).orderBy("landed_at")
    return landed.select(
        "*",
        F.lag("landed_at").over(by_time).alias("previous_at"),
        F.lag("price").over(by_time).alias("previous_price"),
        F.lead("landed_at").over(by_time).alias("next_at"),
    )


def price_revision_alerts_query(
    stream: DataFrame, out_dir: str, delay: timedelta = timedelta(0),
    within: timedelta = timedelta(days=30), factor: float = 10.0, once: bool = True,
):
    """Start the alerts on a stream of trade lines; returns the query and the table behind it.

    A row raises an alert if the record's previous price landed at most ``within``
    earlier and one of the two is at least ``factor`` times the other. Only finite
    prices above 0 count. Rows may come up to ``delay`` behind the latest landing
    time; those that come later still are left out. An alert appears once any line,
    a header or an empty one too, lands more than ``delay`` after it.
    """
    folder, checkpoint = _paths(out_dir, "price_alerts")
    table = SnapshotTable(stream.sparkSession, folder)
    delay_us, within_us = delay // _MICROSECOND, within // _MICROSECOND

    def follow(batch: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            return
        spark = batch.sparkSession
        before = table.latest() or {"settled": None, "alerts": []}
        newest = batch.agg(F.max(F.unix_micros("landed_at"))).first()[0]
        # Rows that landed before this moment are settled.
        settled, earlier = before["settled"], before["settled"]
        if newest is not None:
            settled = newest - delay_us if earlier is None else max(earlier, newest - delay_us)
        if settled is None:
            return
        rows = keyed_versions(batch).withColumn("price", finite_double("price")).where("price > 0")
        rows = rows.select(*NATURAL_KEY, "landed_at", "source_file", "byte_offset", "price")
        if earlier is not None:
            rows = rows.where(F.unix_micros("landed_at") >= earlier)
            rows = rows.unionByName(spark.read.schema(_REMEMBERED).parquet(before["remembered"]))
        at, previous, following = (F.unix_micros(c) for c in ("landed_at", "previous_at", "next_at"))
        new = at < settled if earlier is None else (at >= earlier) & (at < settled)
        large = F.greatest("price", "previous_price") >= factor * F.least("price", "previous_price")
        raises = new & (at - previous <= within_us) & large
        last_settled = (at >= settled - within_us) & (F.coalesce(following, F.lit(settled)) >= settled)
        stays = (at >= settled) | last_settled
        # Most prices are neither, so they are left out before the rows are written and read twice.
        compared = cut_lineage(_compared(rows).where(raises | stays))
        raised = compared.where(raises).select(
            *NATURAL_KEY, F.col("landed_at").alias("alert_at"), "price", "previous_at", "previous_price"
        )
        remembered = compared.where(stays)
        folders = {name: table.new_folder(batch_id, name) for name in ("alerts", "remembered")}
        raised.write.parquet(folders["alerts"])
        remembered.select(*NATURAL_KEY, "landed_at", "source_file", "byte_offset", "price").write.parquet(
            folders["remembered"]
        )
        table.commit_record(
            batch_id, settled=settled, remembered=folders["remembered"],
            alerts=[*before["alerts"], folders["alerts"]],
        )

    writer = stream.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(), table


def raised_alerts(table: SnapshotTable) -> DataFrame:
    """All alerts so far."""
    folders = (table.latest() or {"alerts": []})["alerts"]
    if not folders:
        return table.spark.createDataFrame([], ALERTS)
    return table.spark.read.schema(ALERTS).parquet(*folders)


def stream_price_revision_alerts(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None, **rule
) -> DataFrame:
    """Take in what has landed since the last run, and return all alerts so far."""
    query, table = price_revision_alerts_query(
        trade_line_stream(spark, source, max_files_per_trigger), out_dir, **rule
    )
    _run(query)
    return raised_alerts(table)


# DuckDB over ``trade_lines``.
PRICE_REVISION_ALERTS_SQL = f"""WITH {sql_data_rows("source_file, byte_offset, landed_at")},
k AS (SELECT t_country AS country, t_year AS year, t_comm_code AS comm_code, t_flow AS flow, landed_at, price_num
  FROM d WHERE t_country <> '' AND t_year <> '' AND t_comm_code <> '' AND t_flow <> ''
    AND isfinite(price_num) AND price_num > 0
  QUALIFY row_number() OVER (PARTITION BY t_country, t_year, t_comm_code, t_flow, landed_at
    ORDER BY source_file DESC, byte_offset DESC) = 1)
SELECT country, year, comm_code, flow, landed_at AS alert_at, price_num AS price,
  lag(landed_at) OVER w AS previous_at, lag(price_num) OVER w AS previous_price
FROM k WINDOW w AS (PARTITION BY country, year, comm_code, flow ORDER BY landed_at)
QUALIFY previous_at >= landed_at - INTERVAL 30 DAY
  AND greatest(price, previous_price) >= 10 * least(price, previous_price)"""
