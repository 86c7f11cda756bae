"""Helpers for reading a table as a stream and running `foreachBatch` queries."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.sources.tables import SCHEMAS, table_path

# The state holds every posting id, so it needs a disk-backed store and changelog checkpointing.
# Row count tracking is disabled because it costs an extra lookup per id.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """A stream's trigger and batch size. With an `interval`, e.g. `1 minute`, it runs indefinitely.

    A backlog is processed in batches of `files_per_batch`, so a restart replays at most one batch.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


def read_stream(
    spark: SparkSession, folder: str, table_name: str, settings: Pace
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    # By default, Spark silently skips files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=settings.files_per_batch, maxFileAge="36500d"
    )
    # A plain path must be a directory, whereas a glob can also match a single file.
    return reader.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, f"{{{table_name}}}")
    )


def empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the stream's schema, for jobs that have had no input yet."""
    return stream.sparkSession.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in stream.schema]
    )


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    settings: Pace,
    output_mode: str = "append",
) -> None:
    """Call `handler` with each micro-batch and its id. A restart may replay the last batch."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, _state_store_defaults(stream.sparkSession):
        query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store configs while a query starts."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
