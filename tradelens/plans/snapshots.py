"""A table kept as committed snapshots, for merges that must be rerunnable.

Upserts (streaming micro-batches, incremental loads) rewrite a target
table. Each rewrite goes to a fresh data folder; it becomes the table only
when a small commit file naming it appears. The file is written under another
name and then renamed, so it appears whole or not at all, and renaming it to a
commit that already exists fails. Readers follow the newest commit. So a run
stopped halfway leaves the table as it was, and a replayed batch whose
commit exists is recognized and skipped. Nothing is ever deleted; folders
of abandoned attempts stay where they are.

Paths go through Hadoop's FileSystem API, so the table may live on any
filesystem the cluster mounts.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMITS = "_commits"
_DATA = "data"


class SnapshotTable:
    """A folder holding data versions and the commit log that selects one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _commit_path(self, version: int):
        return self._Path(f"{self.root}/{_COMMITS}/{version:020d}.json")

    def _commit_names(self) -> list[str]:
        folder = self._Path(f"{self.root}/{_COMMITS}")
        if not self._fs.exists(folder):
            return []
        return sorted(
            s.getPath().getName()
            for s in self._fs.listStatus(folder)
            if s.getPath().getName().endswith(".json")
        )

    def _read_commit(self, name: str) -> dict:
        stream = self._fs.open(self._Path(f"{self.root}/{_COMMITS}/{name}"))
        try:
            jio = self.spark.sparkContext._jvm.java.io
            reader = jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)

    def commits(self) -> list[dict]:
        """Every commit record, oldest first."""
        return [self._read_commit(name) for name in self._commit_names()]

    def latest(self) -> dict | None:
        """The newest commit record; only that one file is read."""
        names = self._commit_names()
        return self._read_commit(names[-1]) if names else None

    def has_version(self, version: int) -> bool:
        return bool(self._fs.exists(self._commit_path(version)))

    def read(self, schema: T.StructType | str) -> DataFrame:
        """The table as of the newest commit; empty with ``schema`` before the first."""
        head = self.latest()
        if head is None:
            return self.spark.createDataFrame([], schema)
        paths = sorted(head["parts"].values()) if "parts" in head else [head["data"]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def next_version(self) -> int:
        head = self.latest()
        return 0 if head is None else int(head["version"]) + 1

    def new_folder(self, version: int, label: str = "") -> str:
        """A fresh folder for this attempt's data; never reused."""
        tag = f"-{label}" if label else ""
        return f"{self.root}/{_DATA}/v{version:020d}{tag}-{uuid.uuid4().hex}"

    def commit(self, df: DataFrame, version: int, **info) -> bool:
        """Write ``df`` as version ``version``; False if that version was already committed.

        Versions must grow; ``info`` is stored in the commit record (for
        example the input files a merge consumed).
        """
        if self.has_version(version):
            return False
        data = self.new_folder(version)
        df.write.mode("errorifexists").parquet(data)
        return self.commit_record(version, data=data, **info)

    def commit_record(self, version: int, **record) -> bool:
        """Publish a version whose data folders are already written.

        False if another attempt committed this version first; any other
        failure is raised, so a batch is never taken for committed.
        """
        record = json.dumps({"version": version, **record})
        draft = self._Path(f"{self.root}/{_COMMITS}/_{version:020d}-{uuid.uuid4().hex}.draft")
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(record.encode("utf-8")))
        finally:
            stream.close()
        try:
            self._rename(draft, self._commit_path(version))
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                raise
            self._fs.delete(draft, False)
            return False
        return True

    def _rename(self, source, target) -> None:
        """Rename a file, failing if the target exists."""
        sc = self.spark.sparkContext
        fs = sc._jvm.org.apache.hadoop.fs
        options = sc._gateway.new_array(getattr(fs, "Options$Rename"), 0)
        files = fs.FileContext.getFileContext(self._fs.getUri(), sc._jsc.hadoopConfiguration())
        files.rename(source, target, options)
