"""Lines of very large zip archives, read by byte ranges.

Spark's binary file source hands a whole file to one task and stops at 2 GB.
The data source here reads only an archive's table of contents when the query
is planned. Each task then opens the archive at the places of its own members
and unpacks them as a stream, so one archive occupies many tasks, may be of any
size, and never lies in memory.

A member is packed as one stream and stays in one task. Members are checked
against their length and checksum as they are read. A damaged or cut archive
fails the query, since lines that were already passed on can't be taken back.

Paths are opened by Arrow: local paths and ``file``, ``hdfs``, ``s3``, ``gs``
and ``abfs`` addresses.
"""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Iterator
from itertools import count, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tradelens.sources.archives import text_lines

LINES = pa.schema([("member", pa.string()), ("line_no", pa.int64()), ("value", pa.string())])
_BATCH_ROWS = 8192
# Of the 30 bytes before a member's name: its mark and the lengths of name and extra field.
_LOCAL_HEADER = "<4s22xHH"


def open_file(path: str) -> pa.NativeFile:
    """A file opened for reading at any place, from a task or the driver."""
    files, name = fs.FileSystem.from_uri(path)
    return files.open_input_file(name)


def _open_member(archive: pa.NativeFile, member: zipfile.ZipInfo) -> zipfile.ZipExtFile:
    """A member's unpacked bytes, found without reading the table of contents again."""
    archive.seek(member.header_offset)
    header = archive.read(struct.calcsize(_LOCAL_HEADER))
    mark, name_size, extra_size = struct.unpack(_LOCAL_HEADER, header)
    if mark != b"PK\3\4":
        raise zipfile.BadZipFile(f"member {member.filename} isn't where the archive lists it")
    archive.seek(name_size + extra_size, 1)
    return zipfile.ZipExtFile(archive, "r", member)


def split_members(members: list[zipfile.ZipInfo], split_bytes: int) -> list[list[zipfile.ZipInfo]]:
    """Neighbouring members in groups of about ``split_bytes`` packed bytes, or one larger member."""
    groups: list[list[zipfile.ZipInfo]] = []
    size = 0
    for member in sorted(members, key=lambda m: m.header_offset):
        if not groups or size + member.compress_size > split_bytes:
            groups.append([])
            size = 0
        groups[-1].append(member)
        size += member.compress_size
    return groups


class ZipLines(DataSource):
    """``spark.read.format("zip_lines").load(path)``: member, line_no and value of each line.

    Options: ``split_bytes``, the packed bytes for a task, 128 MB if not given;
    ``line_ending``, ``lf`` or ``any`` (LF, CRLF or a lone CR, and a byte order
    mark is dropped).
    """

    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> str:
        return "member string, line_no bigint, value string"

    def reader(self, schema) -> DataSourceReader:
        return _ZipReader(self.options)


class _ZipReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.split_bytes = int(options.get("split_bytes", 128 << 20))
        self.ending = options.get("line_ending", "any")
        if self.ending not in ("any", "lf"):
            raise ValueError(f"line_ending must be any or lf, not {self.ending}")

    def partitions(self) -> list[InputPartition]:
        with open_file(self.path) as file:
            # Short files are read first: zipfile tries places before their start, which Arrow refuses.
            source = file if file.size() > 1 << 16 else io.BytesIO(file.read())
            with zipfile.ZipFile(source) as archive:
                members = [member for member in archive.infolist() if not member.is_dir()]
        locked = [member.filename for member in members if member.flag_bits & 1]
        if locked:
            raise ValueError(f"{self.path} has encrypted members, such as {locked[0]}")
        return [InputPartition(group) for group in split_members(members, self.split_bytes)] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with open_file(self.path) as archive:
            for member in partition.value:
                lines = text_lines(_open_member(archive, member), only_lf=self.ending == "lf")
                for first in count(1, _BATCH_ROWS):
                    values = list(islice(lines, _BATCH_ROWS))
                    if not values:
                        break
                    numbers = range(first, first + len(values))
                    names = [member.filename] * len(values)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (names, numbers, values)], schema=LINES)


def large_archive_lines(
    spark: SparkSession, path: str, line_ending: str = "any", split_bytes: int | None = None
) -> DataFrame:
    """member, line_no and value for every line of one zip archive, many tasks reading it.

    Splits are as large as Spark's own file splits, smaller where the archive
    would otherwise leave cores idle.
    """
    if split_bytes is None:
        files, name = fs.FileSystem.from_uri(path)
        limit = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        split_bytes = min(limit, files.get_file_info(name).size // spark.sparkContext.defaultParallelism + 1)
    spark.dataSource.register(ZipLines)
    reader = spark.read.format("zip_lines").option("line_ending", line_ending)
    return reader.option("split_bytes", split_bytes).load(path)
