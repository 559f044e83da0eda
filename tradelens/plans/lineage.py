"""Cutting lineage in iterative and multi-pass jobs.

Iterative jobs (repeated clipping) and jobs that read one intermediate
several times (exact medians) write it as a Parquet table under the shared
folder the cluster names in ``spark.checkpoint.dir`` and read it back: the
intermediate is computed once, later passes read narrow columnar files, and
a lost executor never forces a replay of earlier passes. (An eager
``DataFrame.checkpoint`` would compute its input twice: once to count, once
to write.)
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def work_root(spark: SparkSession) -> str:
    """The folder for intermediates and outputs that every executor can reach.

    It is the session's ``spark.checkpoint.dir``. A session on one machine
    that names none gets a temporary folder; on a cluster that would scatter
    the files over the executors' own disks, so the setting is required there.
    """
    root = checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share, "
            f"such as one on HDFS or an object store (master is {master})"
        )
    root = tempfile.mkdtemp(prefix="tradelens-run-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once and return a DataFrame reading the written rows."""
    path = new_folder(df.sparkSession, "tables")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
