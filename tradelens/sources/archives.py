"""Read landed feed files and archives into lines.

Input is a DataFrame in the binary file listing layout (``path``,
``content``, ...), either the landed-files table or
``spark.read.format("binaryFile")`` over a folder. Spark has no zip, tar or
gzip decoder for binary columns, so decoding runs in ``mapInPandas``: each
file is decoded inside one task, files spread over all tasks, and the
output leaves in bounded Arrow batches. Each file is read twice: once to
verify every member to the archive's end mark and checksum, then line by line
from the open member, so a task holds the packed file and a batch of lines.
No path taken from an archive is ever written to disk and no shell is run.

Lines end at LF, CRLF or a lone CR; a final line without an ending counts,
nothing follows a final ending, an empty file gives no lines, and a UTF-8
byte order mark at the start of a file or member is dropped. A file or
archive that cannot be read completely yields no lines, only an error row,
so a truncated upload never contributes half its content.
"""

from __future__ import annotations

import gzip
import io
import tarfile
import zipfile
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BATCH_ROWS = 8192

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("members", T.LongType()),
        T.StructField("unpacked_bytes", T.LongType()),
        T.StructField("packed_bytes", T.LongType()),
    ]
)


def text_lines(handle, only_lf: bool = False) -> Iterator[str]:
    """Lines of an open binary file: BOM dropped, LF/CRLF/CR endings, UTF-8.

    With ``only_lf``, nothing but LF ends a line and all other characters stay.
    """
    encoding, newline = ("utf-8", "\n") if only_lf else ("utf-8-sig", None)
    with io.TextIOWrapper(handle, encoding, errors="replace", newline=newline) as text:
        for line in text:
            yield line.removesuffix("\n")


def file_kind(path: str) -> str | None:
    """'csv', 'csv.gz', 'zip', 'tar' or 'tar.gz' from the file name, else None."""
    p = path
    if p.endswith(".tar.gz") or p.endswith(".tgz"):
        return "tar.gz"
    if p.endswith(".tar"):
        return "tar"
    if p.endswith(".zip"):
        return "zip"
    if p.endswith(".csv.gz"):
        return "csv.gz"
    if p.endswith(".csv"):
        return "csv"
    return None


_CHUNK = 1 << 20


def _drain(handle) -> int:
    """Read a member to its end in chunks (checking it), returning its size."""
    size = 0
    while True:
        block = handle.read(_CHUNK)
        if not block:
            return size
        size += len(block)


class _LastRead:
    """A readable file that remembers the last bytes read from it."""

    def __init__(self, stream):
        self.stream, self.last = stream, b""

    def __getattr__(self, name):
        return getattr(self.stream, name)

    def read(self, size=-1):
        self.last = self.stream.read(size)
        return self.last


def _tar_members(content: bytes, gzipped: bool) -> Iterator[tuple[str, int, io.BufferedIOBase]]:
    """Name, size and open file of each member, read as it is unpacked.

    Raises at the end if the archive stops anywhere but at its end mark: a tar
    cut between two members, or with a damaged header, looks complete so far.
    """
    stream = io.BytesIO(content)
    source = _LastRead(gzip.GzipFile(fileobj=stream) if gzipped else stream)
    with tarfile.open(fileobj=source, mode="r:") as tf:
        for info in tf:
            if info.isfile():
                yield info.name, info.size, tf.extractfile(info)
    if source.last != bytes(tarfile.BLOCKSIZE):
        raise tarfile.ReadError("the archive has no end mark")
    _drain(source)  # checks the gzip checksum, which comes last


def _zip_members(content: bytes) -> Iterator[tuple[str, int, io.BufferedIOBase]]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for info in zf.infolist():
            if not info.is_dir():
                with zf.open(info) as handle:
                    yield info.filename, info.file_size, handle


def open_members(
    path: str, content: bytes, kind: str | None = None
) -> Iterator[tuple[str | None, int | None, io.BufferedIOBase]]:
    """Name, size and open file of each text member, to be read before the next is taken.

    ``kind`` overrides what the path's ending says.
    """
    kind = kind or file_kind(path)
    if kind == "csv":
        return iter([(None, len(content), io.BytesIO(content))])
    if kind == "csv.gz":
        return iter([(None, None, gzip.GzipFile(fileobj=io.BytesIO(content)))])
    if kind == "zip":
        return _zip_members(content)
    if kind in ("tar", "tar.gz"):
        return _tar_members(content, kind == "tar.gz")
    raise ValueError(f"unsupported file type: {path}")


def verify_members(
    path: str, content: bytes, kind: str | None = None
) -> list[tuple[str | None, int]]:
    """Names and unpacked sizes of a landed file's text members.

    Reads every member to its end (checksums and lengths included) while
    keeping only sizes; raises when any part cannot be read.
    """
    found = []
    for name, size, handle in open_members(path, content, kind):
        read = _drain(handle)
        if size is not None and read != size:
            raise EOFError(f"member {name} is truncated")
        found.append((name, read))
    return found


def _decode_batches(
    batches: Iterator[pd.DataFrame], kind: str | None = None
) -> Iterator[pd.DataFrame]:
    out: dict[str, list] = {"path": [], "member": [], "line_no": [], "value": [], "error": []}

    def flush():
        frame = pd.DataFrame(out)
        for v in out.values():
            v.clear()
        return frame

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            content = bytes(content)
            try:
                verify_members(path, content, kind)
            except Exception as exc:  # any decoding failure quarantines the file
                out["path"].append(path)
                out["member"].append(None)
                out["line_no"].append(None)
                out["value"].append(None)
                out["error"].append(f"{type(exc).__name__}: {exc}")
                continue
            for member, _, handle in open_members(path, content, kind):
                for i, line in enumerate(text_lines(handle), start=1):
                    out["path"].append(path)
                    out["member"].append(member)
                    out["line_no"].append(i)
                    out["value"].append(line)
                    out["error"].append(None)
                    if len(out["path"]) >= _BATCH_ROWS:
                        yield flush()
    if out["path"]:
        yield flush()


def decode_landed_files(files: DataFrame) -> DataFrame:
    """Lines of every landed file, plus one error row per unreadable file.

    Columns: path, member (NULL for plain and gzip files), line_no, value,
    error (NULL on line rows). The files are dealt out by path first, as one
    split of the input may hold many.
    """
    spread = files.select("path", "content").repartition("path")
    return spread.mapInPandas(_decode_batches, DECODED_SCHEMA)


def plain_file_lines(files: DataFrame) -> DataFrame:
    """path, line_no, value for every line of every file, read as plain text whatever its name."""
    spread = files.select("path", "content").repartition("path")
    decoded = spread.mapInPandas(partial(_decode_batches, kind="csv"), DECODED_SCHEMA)
    return decoded.select("path", "line_no", "value")


def _with_kinds(files: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    p = F.col("path")
    kind = (
        F.when(p.endswith(".tar.gz") | p.endswith(".tgz"), F.lit("tar.gz"))
        .when(p.endswith(".tar"), F.lit("tar"))
        .when(p.endswith(".zip"), F.lit("zip"))
        .when(p.endswith(".csv.gz"), F.lit("csv.gz"))
        .when(p.endswith(".csv"), F.lit("csv"))
    )
    return files.where(kind.isin(*kinds))


def _lines_only(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull())


def zip_lines(files: DataFrame) -> DataFrame:
    """archive, member, line_no, value for every line of every readable zip."""
    decoded = decode_landed_files(_with_kinds(files, ("zip",)))
    return _lines_only(decoded).select(
        F.col("path").alias("archive"), "member", "line_no", "value"
    )


def tar_lines(files: DataFrame) -> DataFrame:
    """archive, member, line_no, value for every line of every readable tar or tar.gz."""
    decoded = decode_landed_files(_with_kinds(files, ("tar", "tar.gz")))
    return _lines_only(decoded).select(
        F.col("path").alias("archive"), "member", "line_no", "value"
    )


def text_file_lines(files: DataFrame) -> DataFrame:
    """path, line_no, value for every line of every readable .csv and .csv.gz file."""
    decoded = decode_landed_files(_with_kinds(files, ("csv", "csv.gz")))
    return _lines_only(decoded).select("path", "line_no", "value")


def all_file_lines(files: DataFrame) -> DataFrame:
    """path, member, line_no, value for every readable landed file of any format."""
    decoded = decode_landed_files(_with_kinds(files, ("csv", "csv.gz", "zip", "tar", "tar.gz")))
    return _lines_only(decoded).select("path", "member", "line_no", "value")


def unreadable_files(files: DataFrame) -> DataFrame:
    """path and error for each landed file that cannot be read completely."""
    decoded = decode_landed_files(_with_kinds(files, ("csv", "csv.gz", "zip", "tar", "tar.gz")))
    return decoded.where(F.col("error").isNotNull()).select("path", "error")


def _inventory_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content, length in zip(batch["path"], batch["content"], batch["length"]):
            kind = file_kind(path)
            try:
                members = verify_members(path, bytes(content))
                unpacked = sum(size for _, size in members)
                rows.append((path, kind, True, len(members), unpacked, length))
            except Exception:  # an unreadable archive is reported, not raised
                rows.append((path, kind, False, None, None, length))
        yield pd.DataFrame(rows, columns=[f.name for f in INVENTORY_SCHEMA.fields]).astype(
            {"members": "Int64", "unpacked_bytes": "Int64", "packed_bytes": "Int64"}
        )


def archive_inventory(files: DataFrame) -> DataFrame:
    """Each landed archive: kind, whether it reads completely, members and sizes."""
    archives = _with_kinds(files, ("zip", "tar", "tar.gz"))
    return archives.select("path", "content", "length").repartition("path").mapInPandas(
        _inventory_batches, INVENTORY_SCHEMA
    )
