"""Delivery rounds are the same for any order of arrival and across restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir
from tradelens.plans import queries as catalog
from tradelens.sources.lines import LANDED_FILES_SCHEMA
from tradelens.streaming.rounds import DELIVERY_ROUNDS_SQL, stream_delivery_rounds

START = dt.datetime(2024, 3, 1)


def _rounds(hours):
    """(first, last, files) of each round, found by walking through all times."""
    found = []
    for hour in sorted(hours):
        if found and hour - found[-1][1] <= 72:
            found[-1][1:] = [hour, found[-1][2] + 1]
        else:
            found.append([hour, hour, 1])
    return [tuple(one) for one in found]


def test_late_files_extend_and_join_rounds(spark, scratch_dir):
    chosen = random.Random(3)
    # Made-up landing times in hours. The first two are exactly one pause apart,
    # the next two a little more; 400 arrives late and joins its neighbours.
    hours = [0, 72, 144.001, 340, 460] + [chosen.randrange(1000, 9000) for _ in range(60)] + [400]
    feed, out = f"{scratch_dir}/feed", f"{scratch_dir}/out"

    def land(part):
        rows = [(f"f{h}", START + dt.timedelta(hours=h), 10, bytearray()) for h in part]
        spark.createDataFrame(rows, LANDED_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(feed)

    seen = []
    for part in (hours[:5], hours[5:40], hours[40:]):
        land(part)
        seen += part
        rows = stream_delivery_rounds(spark, feed, out, max_files_per_trigger=1).orderBy("first_at").collect()
        expected = [
            (START + dt.timedelta(hours=a), START + dt.timedelta(hours=b), n, 10 * n) for a, b, n in _rounds(seen)
        ]
        assert [tuple(row) for row in rows] == expected
    # Nothing new has landed, so nothing is counted again.
    assert stream_delivery_rounds(spark, feed, out).agg({"files": "sum"}).first()[0] == len(hours)


def test_matches_reference_sql(spark):
    tables = os.path.join(data_dir(), "sf0.01")
    found = catalog.stream_delivery_rounds(spark, tables)
    columns, expected = duckdb_rows(tables, DELIVERY_ROUNDS_SQL, ("landed_files",))
    assert_same_rows(found.collect(), found.columns, expected, columns)
