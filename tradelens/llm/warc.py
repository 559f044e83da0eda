"""Writing and reading web archives (WARC 1.1) that store each payload once.

Of the pages with equal payloads, the one with the smallest key is stored as
a response; every other one becomes a revisit record that refers to it and
carries no payload. Only headers are brought together by digest: revisit
records are written from headers alone, and payloads of responses are read
again when the archives are written.

Archives are compressed record by record, so that tools can seek to a record,
and appear in their folder only when all of them are complete.

Payloads are UTF-8; a null payload is empty. Repeated rows of an original are
all responses. A null url is stored as ``about:blank``. Keys become part of
the record ids, so they must be whole numbers or text without white space.

A page without a key is known by its url and digest instead. It is an original
only if no page with a key has its payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from tradelens.plans.lineage import cut_lineage

RECORD_ID = "urn:page:"
KEYLESS_ID = "urn:keyless-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_RECORD = b"\r\n\r\n"
# An archive is closed at this packed size. A reading task holds a whole one.
FILE_BYTES = 64 << 20


def payload_digest(payload: Column) -> Column:
    """The SHA-1 digest in base 32, as archives write it."""
    digits = F.sha1(payload.cast("binary"))
    # Five hexadecimal digits are four digits of base 32.
    groups = [
        F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)
    ]
    return F.translate(
        F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _with_headers(pages: DataFrame, key: str, url: str, payload: str) -> DataFrame:
    content = F.coalesce(F.col(payload), F.lit(""))
    return pages.select(
        F.col(key).alias("key"),
        F.coalesce(F.regexp_replace(url, r"[\x00-\x20\x7f]", "%20"), F.lit("about:blank")).alias("url"),
        payload_digest(content).alias("digest"),
        F.octet_length(content).cast("bigint").alias("bytes"),
        content.alias("payload"),
    )


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Headers (key, url, digest, bytes) with the original that each page revisits.

    ``original`` is a struct of the key and url of the page whose response
    stores the payload, or null for a response. Its key may be null. Payloads of fewer than
    ``min_bytes`` bytes are all responses.
    """
    originals = (
        headers.where(F.col("bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(F.struct(F.col("key").isNull(), "key", "url")).alias("first"))
        .select("digest", F.struct("first.key", "first.url").alias("original"))
    )
    revisits = ~F.col("original.key").eqNullSafe(F.col("key")) | (
        F.col("key").isNull() & (F.col("original.url") != F.col("url"))
    )
    return headers.join(originals, "digest", "left").withColumn(
        "original", F.when((F.col("bytes") >= min_bytes) & revisits, F.col("original"))
    )


def _record_id(key: Column, url: Column) -> Column:
    """The id of a page's record, whose payload digest is in the column ``digest``."""
    keyless = F.concat(F.lit(f"<{KEYLESS_ID}"), F.sha1(url.cast("binary")), F.lit(":"), F.col("digest"))
    return F.concat(F.coalesce(F.concat(F.lit(f"<{RECORD_ID}"), key), keyless), F.lit(">"))


def _record_head(stamp: Column, revisit: bool) -> Column:
    """All of a record but its payload."""

    def header(name, *value):
        return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))

    answer = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes"), F.lit("\r\n\r\n"),
    )
    refers = [
        header("WARC-Profile", F.lit(REVISIT_PROFILE)),
        header("WARC-Refers-To", _record_id(F.col("original.key"), F.col("original.url"))),
        header("WARC-Refers-To-Target-URI", F.col("original.url")),
        header("WARC-Refers-To-Date", stamp),
    ]
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.lit("revisit" if revisit else "response")),
        header("WARC-Record-ID", _record_id(F.col("key"), F.col("url"))),
        header("WARC-Date", stamp),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        *(refers if revisit else []),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(answer) + (F.lit(0) if revisit else F.col("bytes"))),
        F.lit("\r\n"),
        answer,
    )


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class RecordFiles(DataSource):
    """``df.write.format("warc_records")``: records, given as head and payload, in packed archives.

    Options: ``path``, a new folder, and ``file_bytes``, the packed size at which
    an archive is closed. Each task writes to files of its own in a folder of
    drafts. When all have finished, the drafts that they report are moved to
    their place, so nothing of a task that failed or ran twice is ever seen.
    """

    @classmethod
    def name(cls) -> str:
        return "warc_records"

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return _RecordWriter(self.options["path"], int(self.options["file_bytes"]))


class _RecordWriter(DataSourceArrowWriter):
    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes = path.rstrip("/"), file_bytes
        self.drafts = f"{self.path}/_drafts-{uuid.uuid4().hex}"

    def _place(self, path: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(path)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, drafts = self._place(self.drafts)
        files, archive = [], None
        try:
            for batch in iterator:
                for head, payload in zip(*(batch.column(k) for k in range(2))):
                    if archive is None:
                        store.create_dir(drafts, recursive=True)
                        files.append(f"{uuid.uuid4().hex}.warc.gz")
                        archive = store.open_output_stream(f"{drafts}/{files[-1]}", compression=None)
                    record = b"".join([head.as_py().encode(), payload.as_py().encode(), END_OF_RECORD])
                    archive.write(gzip.compress(record, 6, mtime=0))
                    if archive.tell() >= self.file_bytes:
                        archive.close()
                        archive = None
        finally:
            if archive is not None:
                archive.close()
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        store, drafts = self._place(self.drafts)
        # The folder is there even if there are no records.
        store.create_dir(drafts, recursive=True)
        files = [name for message in messages if message for name in message.files]
        for number, name in enumerate(files):
            store.move(f"{drafts}/{name}", f"{self._place(self.path)[1]}/part-{number:06d}.warc.gz")
        store.delete_dir(drafts)

    def abort(self, messages: list[_Written | None]) -> None:
        """Drafts stay where they are; tasks may still be writing to them."""


def write_archives(
    pages: DataFrame, path: str, date: Column | None = None, key: str = "page_id", url: str = "url",
    payload: str = "html", min_bytes: int = 0, file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per page into archives under ``path``, which must be new.

    ``date`` is the records' timestamp, by default now. Payloads of fewer than
    ``min_bytes`` bytes are all stored. An archive is closed once it has
    ``file_bytes`` packed bytes.
    """
    spark = pages.sparkSession
    store, place = fs.FileSystem.from_uri(path)
    if store.get_file_info(place).type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} exists already")
    now = spark.range(1).select(F.current_timestamp()).first()[0]
    stamp = F.date_format(F.lit(now) if date is None else date, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    whole = _with_headers(pages, key, url, payload)
    resolved = resolve_revisits(whole.drop("payload"), min_bytes)
    revisits = cut_lineage(resolved.where(F.col("original").isNotNull()))
    same = [whole[name].eqNullSafe(revisits[name]) for name in ("key", "url", "digest")]
    responses = whole.join(revisits, same[0] & same[1] & same[2], "left_anti")
    records = responses.select(_record_head(stamp, False).alias("head"), "payload").unionAll(
        revisits.select(_record_head(stamp, True).alias("head"), F.lit("").alias("payload"))
    )
    spark.dataSource.register(RecordFiles)
    writer = records.write.format("warc_records").option("file_bytes", file_bytes)
    writer.mode("append").save(path)


def _headers(stream) -> dict[str, str]:
    """Header lines up to the blank one; the first, which has no name, under an empty name.

    Nothing at the end of the stream.
    """
    if not (first := stream.readline()):
        return {}
    found = {"": first.decode().strip()}
    while (line := stream.readline().strip()):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _records(packed: bytes):
    """(type, record id, url, digest, payload length, refers to, payload) of each record."""
    with gzip.open(io.BytesIO(packed)) as archive:
        while True:
            headers = _headers(archive)
            if not headers:
                return
            if not headers[""]:
                raise ValueError("damaged archive: a record has no header")
            block = io.BytesIO(archive.read(int(headers["content-length"])))
            archive.read(len(END_OF_RECORD))
            length = int(_headers(block)["content-length"])
            payload, digest = None, headers["warc-payload-digest"].removeprefix("sha1:")
            if headers["warc-type"] == "response":
                payload = block.read()
                if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged payload in record {headers['warc-record-id']}")
            refers = headers.get("warc-refers-to", "").strip("<>") or None
            yield (
                headers["warc-type"], headers["warc-record-id"].strip("<>"),
                headers["warc-target-uri"], digest, length, refers, payload,
            )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder.

    Columns: record_type, key, url, payload_digest, payload_bytes, refers_to
    (the key of the original of a revisit) and payload, which only responses
    have; leave ``payloads`` out where only the headers are needed. Payloads
    are checked against their digests either way. The key of a page without
    one is null, also in refers_to; the digest still leads to the payload.
    """

    names = ["record_type", "key", "url", "payload_digest", "payload_bytes", "refers_to", "payload"]
    kinds = [*(pa.string() for _ in range(4)), pa.int64(), pa.string(), pa.binary()]

    def batch(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names
        )

    def read(batches):
        for files in batches:
            for packed in files.column(0):
                rows, held = [], 0
                for record in _records(packed.as_py()):
                    rows.append(record if payloads else (*record[:-1], None))
                    held += len(rows[-1][-1] or b"") + 500
                    if held > 8 << 20:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    found = files.select("content").mapInArrow(
        read,
        "record_type string, key string, url string, payload_digest string, "
        "payload_bytes bigint, refers_to string, payload binary",
    )
    return found.withColumns(
        {
            name: F.when(
                ~F.col(name).startswith(KEYLESS_ID), F.regexp_replace(name, f"^{RECORD_ID}", "")
            )
            for name in ("key", "refers_to")
        }
    )
