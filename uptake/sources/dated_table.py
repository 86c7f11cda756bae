"""A date-partitioned Parquet table whose partitions are written and overwritten independently."""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from uptake.sources import filesystem

_COMPLETE_MARKER = "_COMPLETE"


class DatePartitionedTable:
    """A table with a completion marker per partition, so partial writes can be retried."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        self._spark = spark
        self._path = path
        self._column = partition_column

    @property
    def digests(self) -> dict[datetime.date, str]:
        """The input digest of each completed partition, keyed by date."""
        names = filesystem.list_folders_with_marker(
            self._spark, self._path, _COMPLETE_MARKER
        )
        days = [datetime.date.fromisoformat(name.partition("=")[2]) for name in names]
        return {
            day: filesystem.read_text(self._spark, self._marker(day)) for day in days
        }

    def replace(self, df: DataFrame, digests: Mapping[datetime.date, str]) -> None:
        """Overwrite only the partitions in `digests` with `df`, which must have no other dates."""
        # Old partitions and their markers are deleted only after all new rows are written.
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self._column).parquet(self._path)
        # A partition that still has its marker received no rows, so truncate it explicitly.
        for day in self.digests.keys() & digests.keys():
            df.drop(self._column).limit(0).write.mode("overwrite").parquet(
                self._folder(day)
            )
        for day, digest in digests.items():
            filesystem.write_text(self._spark, self._marker(day), digest)

    def read(self, schema: StructType) -> DataFrame:
        """Read all partitions. Filtering on the date column enables partition pruning."""
        return self._spark.read.schema(schema).parquet(self._path).select(schema.names)

    def _marker(self, day: datetime.date) -> str:
        return f"{self._folder(day)}/{_COMPLETE_MARKER}"

    def _folder(self, day: datetime.date) -> str:
        return f"{self._path}/{self._column}={day.isoformat()}"
