"""Committed snapshots: replays are skipped, stops leave the table unchanged.

Rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import trade_table
from tradelens.operators import records
from tradelens.plans import curate
from tradelens.plans.snapshots import SnapshotTable

SCHEMA = "k string, v bigint"


def test_versions_commit_once_and_latest_wins(spark, scratch_dir):
    table = SnapshotTable(spark, os.path.join(scratch_dir, "t"))
    assert table.latest() is None and table.read(SCHEMA).count() == 0
    assert table.commit(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    assert not table.commit(spark.createDataFrame([("a", 99)], SCHEMA), 0)
    assert table.commit(spark.createDataFrame([("a", 2), ("b", 3)], SCHEMA), 1)
    assert table.latest()["version"] == 1
    assert sorted(tuple(r) for r in table.read(SCHEMA).collect()) == [("a", 2), ("b", 3)]
    assert [c["version"] for c in table.commits()] == [0, 1]


def test_upsert_stopped_before_commit_changes_nothing(spark, scratch_dir, monkeypatch):
    t0 = dt.datetime(2024, 1, 1)
    first = [("f1", 0, "Brazil;2016;1;x;Export;5;1;kg;1;c", t0)]
    second = [("f2", 0, "Brazil;2016;1;x;Export;7;1;kg;1;c", t0 + dt.timedelta(days=1))]
    target = os.path.join(scratch_dir, "current")
    curate.upsert_trade_lines(spark, trade_table(spark, first), target)

    def stopped(self, version, **record):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as m:
        m.setattr(SnapshotTable, "commit_record", stopped)
        with pytest.raises(RuntimeError):
            curate.upsert_trade_lines(spark, trade_table(spark, second), target)
    assert [r.price for r in curate.read_current_state(spark, target).collect()] == ["5"]
    curate.upsert_trade_lines(spark, trade_table(spark, second), target)
    got = curate.read_current_state(spark, target)
    expected = records.latest_trade_records(trade_table(spark, first + second))
    assert_same_rows(got.collect(), got.columns, expected.collect(), expected.columns)


def test_a_stop_while_writing_the_commit_leaves_the_table_readable(spark, scratch_dir, monkeypatch):
    table = SnapshotTable(spark, os.path.join(scratch_dir, "t"))
    assert table.commit(spark.createDataFrame([("a", 1)], SCHEMA), 0)

    def stopped(self, source, target):
        raise RuntimeError("stopped before the commit appeared")

    with monkeypatch.context() as m:
        m.setattr(SnapshotTable, "_rename", stopped)
        with pytest.raises(RuntimeError):
            table.commit(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    assert not table.has_version(1)
    assert [tuple(r) for r in table.read(SCHEMA).collect()] == [("a", 1)]
    # The batch is replayed and not taken for committed.
    assert table.commit(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    assert [tuple(r) for r in table.read(SCHEMA).collect()] == [("a", 2)]


def test_a_commit_that_exists_is_reported_and_storage_errors_are_raised(spark, scratch_dir):
    from py4j.protocol import Py4JJavaError

    table = SnapshotTable(spark, os.path.join(scratch_dir, "t"))
    assert table.commit_record(0, data="first")
    assert not table.commit_record(0, data="second")
    assert table.latest()["data"] == "first"
    blocked = os.path.join(scratch_dir, "file")
    open(blocked, "w").close()
    with pytest.raises(Py4JJavaError):
        SnapshotTable(spark, os.path.join(blocked, "t")).commit_record(0, data="lost")


def test_merges_leave_the_files_of_untouched_parts(spark, scratch_dir):
    t0 = dt.datetime(2024, 1, 1)
    first = [("f1", k, f"Brazil;2016;{k};x;Export;5;1;kg;1;c", t0) for k in range(200)]
    second = [("f2", 0, "Brazil;2016;7;x;Export;9;1;kg;1;c", t0 + dt.timedelta(days=1))]
    target = os.path.join(scratch_dir, "current")
    store = SnapshotTable(spark, f"{target}/current")
    curate.upsert_trade_lines(spark, trade_table(spark, first), target, rows_per_part=10)
    before = store.latest()["parts"]
    curate.upsert_trade_lines(spark, trade_table(spark, second), target, rows_per_part=10)
    after = store.latest()["parts"]
    assert len(before) > 10
    assert [name for name in before if before[name] != after[name]] == [
        name for name in after if "v00000000000000000001" in after[name]
    ]
    assert sum(before[name] != after[name] for name in before) == 1
    expected = records.latest_trade_records(trade_table(spark, first + second))
    got = curate.read_current_state(spark, target)
    assert_same_rows(got.collect(), got.columns, expected.collect(), expected.columns)


def test_parts_grow_in_number_with_the_table(spark, scratch_dir):
    t0 = dt.datetime(2024, 1, 1)
    target = os.path.join(scratch_dir, "current")
    store = SnapshotTable(spark, f"{target}/current")
    # One record, many, one that hits a part split long ago, then changes to all.
    batches = [range(1), range(90), range(500, 501), range(501, 504), range(400)]
    seen, counts = [], []
    for number, keys in enumerate(batches):
        landed = t0 + dt.timedelta(days=number)
        rows = [(f"f{number}", k, f"Brazil;2016;{k};x;Export;{number};1;kg;1;c", landed) for k in keys]
        seen += rows
        curate.upsert_trade_lines(spark, trade_table(spark, rows), target, rows_per_part=8)
        head = store.latest()
        counts.append(len(head["parts"]))
        assert sum(head["rows"].values()) == len({row[2].split(";")[2] for row in seen})
        expected = records.latest_trade_records(trade_table(spark, seen))
        got = curate.read_current_state(spark, target)
        assert_same_rows(got.collect(), got.columns, expected.collect(), expected.columns)
    assert counts[0] == 1 and counts[1] > 8 and counts[4] > 2 * counts[1]
