"""Intermediate results live in the folder named by ``spark.checkpoint.dir``, where they outlive any executor."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from triplint.runtime.storage import join_path, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. If none is set, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor of {master} can reach."
        )
    folder = tempfile.mkdtemp(prefix="triplint-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs without an explicit output location."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that downstream steps do not rescan its input."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning, and gives the optimiser an accurate size.
    """
    spark = df.sparkSession
    path = new_workspace(spark, prefix)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(escape_glob(path))
