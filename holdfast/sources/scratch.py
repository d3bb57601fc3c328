"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage.

    Downstream steps can read it repeatedly with the same partitioning, even after executors are lost.
    """
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is retained until the checkpoint directory expires.

    Unlike `materialize`, this enables column pruning and accurate size statistics but does not preserve partitioning.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_rdd(rdd: RDD) -> None:
    """Unpersist an RDD and delete its checkpoint, if any. The RDD must not be read again."""
    rdd.unpersist()
    if checkpoint_file := rdd.getCheckpointFile():
        path = rdd.context._jvm.org.apache.hadoop.fs.Path(checkpoint_file)
        path.getFileSystem(rdd.context._jsc.hadoopConfiguration()).delete(path, True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in shared storage."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, initializing it on first use."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(
                CHECKPOINT_SETTING, None
            ) or _create_local_folder(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="holdfast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
