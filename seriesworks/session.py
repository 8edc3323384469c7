"""Session-level helpers: the shared work folder and cutting lineage."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    When the session names none (a local test session), a fresh folder is made
    and registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="seriesworks-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the shared folder for one run of a job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before a table is rewritten from itself and between training rounds,
    so a lost executor recomputes from the checkpoint rather than from the start.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Let tables opened inside list their folders with one task per core.

    Spark starts a task for every folder otherwise, which for a table with a folder
    per symbol takes longer than reading it.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)
