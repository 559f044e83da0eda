"""Order-preserving compaction of many small text files into a few.

Files are taken in ascending path order and their lines in file order; an
optional separator line follows each file. The lines are numbered through
counts per partition, so numbering never gathers them, or one row per file,
in one task. The output is range-partitioned on that number into
``num_files`` ordered part files.
"""

from __future__ import annotations

from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.reports import number_in_order
from tradelens.sources.archives import plain_file_lines, text_lines
from tradelens.sources.large_archives import open_file

_BATCH_ROWS = 8192


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """path and address of every file directly in ``folder``, whatever its name.

    Spark's own readers pass over names that start with ``_`` or ``.``.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    paths = [status.getPath() for status in found if status.isFile()]
    return spark.createDataFrame([(p.toString(), p.toUri().toString()) for p in paths], "path string, address string")


def folder_lines(files: DataFrame) -> DataFrame:
    """path, line_no and value for every line of the files, each read as a stream by one task."""

    def read(batches):
        for batch in batches:
            for path, address in zip(*(column.to_pylist() for column in batch.columns)):
                with open_file(address) as file:
                    lines = text_lines(file)
                    for first in count(1, _BATCH_ROWS):
                        values = list(islice(lines, _BATCH_ROWS))
                        if not values:
                            break
                        yield pa.RecordBatch.from_pydict(
                            {"path": [path] * len(values), "line_no": range(first, first + len(values)), "value": values}
                        )

    dealt = files.select("path", "address").repartition("path")
    return dealt.mapInArrow(read, "path string, line_no bigint, value string")


def compacted_lines(lines: DataFrame, files: DataFrame, separator: str | None = None) -> DataFrame:
    """seq, source_path, value for the ``lines`` (path, line_no, value) of all ``files``, in order."""
    lines = lines.withColumn("_ends", F.lit(False))
    if separator is not None:
        ends = files.select(
            "path", F.lit(0).cast("bigint").alias("line_no"), F.lit(separator).alias("value"),
            F.lit(True).alias("_ends"),
        )
        lines = lines.unionByName(ends)
    numbered = number_in_order(lines, ["path", "_ends", "line_no"], "seq")
    return numbered.select(
        (F.col("seq") - 1).alias("seq"),
        F.when(~F.col("_ends"), F.col("path")).alias("source_path"),
        "value",
    )


def compact_text_files(
    files: DataFrame, destination: str, num_files: int = 1, separator: str | None = None
) -> DataFrame:
    """Write the files' lines, in order, as ``num_files`` text files at a new ``destination``.

    Every row of ``files`` is taken, whatever its name. Returns the compacted
    rows (seq, source_path, value); separator rows have a NULL source_path.
    """
    return _write(compacted_lines(plain_file_lines(files), files, separator), destination, num_files)


def _write(rows: DataFrame, destination: str, num_files: int) -> DataFrame:
    ordered = rows.repartitionByRange(num_files, "seq").sortWithinPartitions("seq")
    ordered.select("value").write.mode("errorifexists").text(destination)
    return rows


def compact_folder(
    spark: SparkSession, folder: str, destination: str, num_files: int = 1,
    separator: str | None = None,
) -> DataFrame:
    """Compact all files directly inside ``folder``, whatever their names; sub-folders aren't read."""
    files = folder_files(spark, folder)
    return _write(compacted_lines(folder_lines(files), files, separator), destination, num_files)
