"""Session helpers: building a session for the command-line jobs and finding shared storage.

Jobs that write (exports, merges, streams) put their output under the folder named by
the session's ``spark.checkpoint.dir``, which must be storage that the driver and every
executor can reach.  Jobs that only read need no such folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_step_folders: ContextVar[list[str] | None] = ContextVar("step_folders", default=None)


def build_session(app_name: str = "meterline", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution (runtime re-planning, skew-join splitting) on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    for key, value in {**defaults, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder for job output and streaming progress, taken from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"this job writes files: set {CHECKPOINT_CONF} to a folder on storage shared by the cluster")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job, under the shared root; never reused."""
    return f"{shared_root(spark)}/meterline/{job_name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job_name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and return it read back.

    This cuts the lineage: a lost executor costs a re-read of files, not the steps before.
    """
    path = new_run_dir(df.sparkSession, job_name)
    if (folders := _step_folders.get()) is not None:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def steps_removed(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the folders that ``stored`` makes within the block, once it ends.

    Write the block's result before that, as it may read them.  The list of folders is given, so
    that others made in the same run can be added.  A block that fails leaves them all.
    """
    folders = []
    outer = _step_folders.set(folders)
    try:
        yield folders
    finally:
        _step_folders.reset(outer)
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
