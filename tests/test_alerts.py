"""Price revision alerts against a search through all rows, in batches of different sizes."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tests.conftest import trade_table
from tradelens.streaming import alerts

START = dt.datetime(2024, 1, 1)
LAST = START + dt.timedelta(days=400)


@pytest.fixture
def rows():
    """Made-up revisions of few records, some landing together, some repeated or without a price."""
    chosen = random.Random(11)
    rows = []
    for number in range(600):
        landed = START + dt.timedelta(days=chosen.randrange(300))
        price = chosen.choice(["5", "50", "49.9", "700", "7e3", "0", "-5", "NaN", "", "x", "Infinity"])
        value = f" Land{chosen.randrange(3)};200{chosen.randrange(2)};{chosen.choice(['1', '1', '2', ''])};c;Export;{price};1;kg;2;a"
        rows.append((f"file {chosen.randrange(3)}", number, value, landed))
    return sorted(rows + rows[:50], key=lambda row: row[3])


def expected(rows):
    last = {}
    for file, offset, value, landed in sorted(set(rows), key=lambda row: (row[3], row[0], row[1])):
        fields = [field.strip() for field in value.split(";")]
        try:
            price = float(fields[5])
        except ValueError:
            continue
        if all(fields[k] for k in (0, 1, 2, 4)) and 0 < price < float("inf"):
            last.setdefault((fields[0], fields[1], fields[2], fields[4]), {})[landed] = price
    found = []
    for record, prices in last.items():
        times = sorted(prices)
        for before, at in zip(times, times[1:]):
            high, low = max(prices[before], prices[at]), min(prices[before], prices[at])
            if at - before <= dt.timedelta(days=30) and high >= 10 * low:
                found.append((*record, at, prices[at], before, prices[before]))
    return sorted(found)


@pytest.mark.parametrize("batches", [1, 7])
def test_finds_each_revision_once(spark, scratch_dir, rows, batches):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    # Cut anywhere, also between rows that landed together.
    cuts = [len(rows) * k // batches for k in range(batches + 1)]
    for low, high in zip(cuts, cuts[1:]):
        trade_table(spark, rows[low:high]).coalesce(1).write.mode("append").parquet(landing)
        alerts.stream_price_revision_alerts(spark, landing, out)
    trade_table(spark, [("end", 0, "", LAST)]).write.mode("append").parquet(landing)
    found = alerts.stream_price_revision_alerts(spark, landing, out)
    assert len(expected(rows)) > 50
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_rows_out_of_order_within_the_delay(spark, scratch_dir, rows):
    landing, delay = f"{scratch_dir}/landing", dt.timedelta(days=301)
    for part in (rows[::2], rows[1::2], [("end", 0, "", LAST + delay)]):
        trade_table(spark, part).coalesce(1).write.mode("append").parquet(landing)
        found = alerts.stream_price_revision_alerts(spark, landing, f"{scratch_dir}/out", delay=delay)
    assert sorted(map(tuple, found.collect())) == expected(rows)
    # Only what may still be compared is remembered.
    table = alerts.SnapshotTable(spark, f"{scratch_dir}/out/price_alerts")
    assert spark.read.parquet(table.latest()["remembered"]).count() == 0


def test_a_repeated_batch_changes_nothing(spark, scratch_dir, rows):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    trade_table(spark, rows + [("end", 0, "", LAST)]).write.parquet(landing)
    first = alerts.stream_price_revision_alerts(spark, landing, out).collect()
    # As after a stop before the stream noted that the batch was done.
    os.rename(f"{out}/_checkpoints", f"{out}/lost")
    assert alerts.stream_price_revision_alerts(spark, landing, out).collect() == first


def test_prices_no_longer_needed_are_not_written(spark, scratch_dir, rows, monkeypatch):
    written = []

    def counted(df):
        written.append(write(df))
        return written[-1]

    write = alerts.cut_lineage
    monkeypatch.setattr(alerts, "cut_lineage", counted)
    trade_table(spark, rows + [("end", 0, "", LAST)]).write.parquet(f"{scratch_dir}/landing")
    found = alerts.stream_price_revision_alerts(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out")
    # The last line lands long after the prices, so none is remembered.
    assert [df.count() for df in written] == [found.count()]
