"""Limit Python worker memory. Spark reuses workers, so retained memory persists across tasks."""

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import DataFrame

from uptake.session import session_settings
from uptake.workspace import stored

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Several copies of each batch are held in JVM and Python memory pools that don't shrink.
TEXT_BATCH_BYTES = 4 * 1024**2


def materialize_text_step(df: DataFrame) -> DataFrame:
    """Materialise a Python text-processing step with `stored`, using small Arrow batches.

    A text that exceeds the batch size is not split.
    """
    with session_settings(
        df.sparkSession, {BATCH_BYTES_SETTING: str(TEXT_BATCH_BYTES)}
    ):
        return stored(df)


def release_freed_memory() -> None:
    """Release freed memory retained by Arrow and the C allocator to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
