"""Curated trade table and incremental current-state merges.

The curated table is typed, deduplicated by source position and
partitioned by year. A run replaces only the year partitions it carries:
it writes them to a fresh folder and commits a new partition map, so
partitions of other years keep pointing at their earlier files and nothing
is overwritten in place. Lines that are not data rows go to a quarantine
table with the reason.

The current-state merge applies batches of newly landed feed files to a
table keyed by (country, year, comm_code, flow). Each commit records the
files it merged, by name, so a rerun after a stop neither skips nor
doubles a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators import records
from tradelens.plans.lineage import cut_lineage
from tradelens.plans.snapshots import SnapshotTable

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("comm_code", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("flow", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("quantity_name", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
    ]
)
_PART = "year_part"
_NULL_YEAR = "null"


def curate_trade_table(spark: SparkSession, table: DataFrame, target: str) -> bool:
    """Merge one run of trade lines into the curated table at ``target``.

    Writes the run's year partitions and quarantined lines to new folders
    and commits them. Returns False if another writer committed first.
    """
    store = SnapshotTable(spark, f"{target.rstrip('/')}/curated")
    head = store.latest() or {"partitions": {}, "quarantine": []}
    version = store.next_version()

    typed = records.typed_trade_rows(table)
    keyed = typed.withColumn(
        _PART, F.coalesce(F.col("year").cast("string"), F.lit(_NULL_YEAR))
    )
    data = store.new_folder(version, "data")
    # A few files per year, however many tasks there are.
    keyed.hint("rebalance", _PART).write.mode("errorifexists").partitionBy(_PART).parquet(data)
    partitions = dict(head["partitions"])
    for value in _partition_values(spark, data):
        partitions[value] = f"{data}/{_PART}={value}"

    quarantine = store.new_folder(version, "quarantine")
    records.distinct_positions(records.rejected_line_quarantine(table)).write.mode(
        "errorifexists"
    ).parquet(quarantine)
    return store.commit_record(
        version, partitions=partitions, quarantine=head["quarantine"] + [quarantine]
    )


def _partition_values(spark: SparkSession, folder: str) -> list[str]:
    """Values of the year partitions a write created, from the folder listing."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{_PART}="
    return sorted(
        s.getPath().getName()[len(prefix):]
        for s in fs.listStatus(path)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )


def read_curated(spark: SparkSession, target: str) -> DataFrame:
    """The curated table as of its newest commit."""
    head = SnapshotTable(spark, f"{target.rstrip('/')}/curated").latest()
    paths = sorted(head["partitions"].values()) if head else []
    if not paths:
        return spark.createDataFrame([], CURATED_SCHEMA)
    # Partition folders are read directly, so the year comes from the files.
    return spark.read.schema(CURATED_SCHEMA).parquet(*paths)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Every quarantined line of every committed run."""
    head = SnapshotTable(spark, f"{target.rstrip('/')}/curated").latest()
    paths = head["quarantine"] if head else []
    schema = "source_file string, byte_offset bigint, value string, reason string, fields int"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


FILES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])

STATE_SCHEMA = T.StructType(
    [
        T.StructField(c, {"byte_offset": T.LongType(), "landed_at": T.TimestampType()}.get(c, T.StringType()))
        for c in records.CURRENT_STATE_COLUMNS
    ]
)
# The current-state table is split by a hash of the natural key into parts of about so many records.
ROWS_PER_PART = 500_000
_STATE_PART = "key_part"


def _part_name(parts: int) -> Column:
    """The part that a record falls into where a table has so many, such as ``5of8``."""
    number = F.pmod(F.xxhash64(*records.NATURAL_KEY), F.lit(parts).cast("bigint")).cast("string")
    return F.concat(number, F.lit(f"of{parts}"))


def _splits(parts: dict[str, str]) -> list[int]:
    """Into how many parts the table was split when each of ``parts`` was written."""
    return sorted({int(name.partition("of")[2]) for name in parts})


def _touched_parts(fresh: DataFrame, parts: dict[str, str]) -> list[str]:
    """The parts that may hold keys of ``fresh``.

    Parts are always split in halves, so a key falls into one of them at most.
    """
    if not parts:
        return []
    names = fresh.select(F.explode(F.array(*map(_part_name, _splits(parts))))).distinct()
    return [row[0] for row in names.collect() if row[0] in parts]


def merge_current_state(
    store: SnapshotTable, versions: DataFrame, version: int, rows_per_part: int = ROWS_PER_PART, **info
) -> bool:
    """Merge versions of trade records into the current-state table and commit it.

    Only the parts of the table that hold keys of ``versions`` are read and
    written anew; the others keep their files. The table has about one part for
    every ``rows_per_part`` records: as it grows, parts are split when they are next
    written, and a small batch leaves most of a large table alone.
    """
    fresh = cut_lineage(versions.select(*records.CURRENT_STATE_COLUMNS))
    head = store.latest() or {}
    parts, rows = dict(head.get("parts", {})), dict(head.get("rows", {}))
    touched = _touched_parts(fresh, parts)
    merged = fresh
    if touched:
        stored = store.spark.read.schema(STATE_SCHEMA).parquet(*(parts[name] for name in touched))
        merged = merged.unionByName(stored)
    # At least as many as before, so that no new part overlaps an untouched one.
    split = max(_splits(parts), default=1)
    total = sum(rows.values()) + fresh.count()
    while total > rows_per_part * split:
        split *= 2
    data = store.new_folder(version, "state")
    (
        records.latest_versions(merged)
        .withColumn(_STATE_PART, _part_name(split))
        # Few files per part, however large or small the parts are.
        .hint("rebalance", _STATE_PART)
        .write.mode("errorifexists")
        .partitionBy(_STATE_PART)
        .parquet(data)
    )
    for name in touched:
        del parts[name], rows[name]
    # The number of records comes from the files' own statistics.
    written = store.spark.read.schema(f"country string, {_STATE_PART} string").parquet(data)
    for name, count in written.groupBy(_STATE_PART).count().collect():
        parts[name], rows[name] = f"{data}/{_STATE_PART}={name}", count
    return store.commit_record(version, parts=parts, rows=rows, **info)


def upsert_trade_lines(
    spark: SparkSession, table: DataFrame, target: str, rows_per_part: int = ROWS_PER_PART
) -> bool:
    """Merge the data rows of ``table`` into the current-state table at ``target``.

    Rows from files already merged by an earlier commit are ignored; a row
    replaces the stored one for its key only if it wins on landed_at, then
    source_file, then byte_offset. The merged state and the list of merged
    files are committed together. Returns False if nothing was committed
    (another writer won the version).
    """
    store = SnapshotTable(spark, f"{target.rstrip('/')}/current")
    head = store.latest()
    version = store.next_version()
    if head is None:
        merged_files = spark.createDataFrame([], FILES_SCHEMA)
    else:
        merged_files = spark.read.schema(FILES_SCHEMA).parquet(*head["files"])
    # File names alone (one column of the run) decide what is new.
    new_files = cut_lineage(
        table.select("source_file").distinct().join(merged_files, "source_file", "left_anti")
    )
    listed = store.new_folder(version, "files")
    new_files.write.mode("errorifexists").parquet(listed)
    fresh = records.keyed_versions(table).join(new_files, "source_file", "left_semi")
    files = (head["files"] if head else []) + [listed]
    return merge_current_state(store, fresh, version, rows_per_part, files=files)


def read_current_state(spark: SparkSession, target: str) -> DataFrame:
    """The current-state table as of the newest commit."""
    store = SnapshotTable(spark, f"{target.rstrip('/')}/current")
    if store.latest() is None:
        raise FileNotFoundError(f"no committed current-state table at {target}")
    return store.read(STATE_SCHEMA)
