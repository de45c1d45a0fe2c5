"""Where jobs keep their intermediate files.

Every intermediate (checkpoints, staged stream outputs, trained models of the named
queries) goes below the session's checkpoint folder, which on a cluster must be a shared
file system named by ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring it from the session if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strandline-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path below the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and cut its lineage.

    The rows are cached while the checkpoint is written, so they are computed once.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def bound_text_batches(spark: SparkSession, size: int = 2 << 20) -> None:
    """From now on, hand rows to Python tasks in Arrow batches of at most ``size`` bytes.

    By default a batch may hold 10,000 whole texts or 64 MB, and what a task makes of them takes
    several times that.  A smaller limit of the session stays.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(setting).rstrip("b")) > size:
        spark.conf.set(setting, f"{size}b")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, on any file system that Spark reads."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan gives too few partitions.

    A large table already arrives in many splits and is left alone; a table stored as
    one row group would otherwise be tokenized by a single task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
