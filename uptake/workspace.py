"""Helpers for writing intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from uptake.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SHARED_FOLDER_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, using it as Spark's checkpoint directory if none is set.

    The folder must be configured on a cluster. Only local mode falls back to a temporary one.
    """
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if folder is None and not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = folder or _temporary_folder()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, dest: str | None) -> str:
    """Return `dest` if given, otherwise a unique path in the shared folder."""
    return dest or f"{shared_folder(spark)}/uptake-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of `df` to the shared folder and return the result."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Materialize `df` like `checkpointed`, but as Parquet to allow column pruning downstream.

    With `free_shuffles`, Spark deletes the query's shuffle files as soon as the write completes,
    instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    folder = output_folder(spark, None)
    with session_settings(
        spark, {SHUFFLE_CLEANUP_SETTING: "true"} if free_shuffles else {}
    ):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="uptake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
