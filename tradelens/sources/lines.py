"""Line sources: text feed files and the landed trade-lines table.

``read_lines`` is the plain text scan the count jobs run on: a file, a
folder or a glob, LF, CR or CRLF endings, gzip and other codecs chosen by
file extension, a leading UTF-8 byte order mark skipped. Every source
yields a ``value`` column, so every query runs on any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRADE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text lines of a file, folder or glob as a ``value`` column."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths)


def read_lines_with_source(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text lines with the path of the file each came from."""
    return read_lines(spark, path).select(
        F.col("_metadata.file_path").alias("source_file"), "value"
    )


def read_trade_lines(spark: SparkSession, path: str) -> DataFrame:
    """The landed trade-lines table (Parquet): source_file, byte_offset, value, landed_at."""
    return spark.read.parquet(path)


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """A table of landed files in the binary file listing layout (Parquet)."""
    return spark.read.parquet(path)


def read_binary_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Files of a folder or glob in the landed-files layout, read as bytes.

    Spark's binary file source limits each file to 2 GB.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path).select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
