"""Session-level helpers: where results and checkpoints go.

Results and lineage cuts live under the cluster's shared checkpoint folder,
read from ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a private temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up when missing in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="segwise-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; never reused, so nothing is overwritten."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/segwise/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a path with wildcards, in any storage Spark can read."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new path and return it read back.

    Reading the written table back cuts the lineage: later steps and
    retries after a lost executor start from the stored files.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_result(df: DataFrame, job: str, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Write a job's result table to a new run folder and return it read back."""
    out = write_table(df, run_folder(df.sparkSession, job))
    return out.select(*columns) if columns else out


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` to the shared folder, cutting its lineage.

    The rows are persisted while the checkpoint is taken, so they are
    computed once rather than once to count and again to write the files.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
