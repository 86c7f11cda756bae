"""A raw table maintained by incrementally merging delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators.ledger import latest_deliveries
from uptake.operators.parsing import parse_lines
from uptake.operators.skew import broadcast_if_small
from uptake.sources.deliveries import file_lines
from uptake.sources.keyed_table import KeyedTable
from uptake.sources.tables import Feed
from uptake.workspace import checkpointed


class StoredFeed:
    """A feed stored as three keyed tables in one folder. Every method is safe to retry on failure.

    `rows` holds the raw rows, keyed by their first column, with their source `file_id` and
    `line_no`. `set_aside` quarantines rejected lines, and `merged_files` tracks the ids of fully
    processed files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, feed: Feed, name: str = "rows"
    ):
        self.feed = feed
        self.rows = KeyedTable(spark, f"{folder}/{name}", [feed.key])
        self.set_aside = KeyedTable(
            spark, f"{folder}/set_aside_lines", ["file_id", "line_no"]
        )
        self.merged_files = KeyedTable(spark, f"{folder}/merged_files", ["file_id"])

    def seed(self, raw_df: DataFrame) -> None:
        """Initialize the table from `raw_df` if absent. Duplicate ids remain until overwritten."""
        null_lineage = {
            "file_id": F.lit(None).cast("bigint"),
            "line_no": F.lit(None).cast("int"),
        }
        if not self.rows.exists:
            self.rows.upsert(raw_df.withColumns(null_lineage))

    def merge(self, files: DataFrame) -> None:
        """Upsert rows from this feed's unprocessed `files`, which may arrive in any order."""
        feed_files = files.filter(F.col("file_name") == self.feed.file_name)
        file_ids = feed_files.select("file_id")
        if self.merged_files.exists:
            file_ids = file_ids.join(self.merged_files.read(), "file_id", "left_anti")
        file_ids = checkpointed(file_ids)
        min_file_id = file_ids.agg(F.min("file_id")).first()[0]
        if min_file_id is None and self.merged_files.exists:
            return

        # Predicate pushdown lets the scan skip the contents of earlier files.
        recent_files = feed_files.filter(F.col("file_id") >= F.lit(min_file_id))
        lines = file_lines(
            recent_files.join(broadcast_if_small(file_ids), "file_id", "left_semi")
        )
        parsed = parse_lines(lines, self.feed.columns, required=self.feed.key)
        self.set_aside.upsert(parsed.rejected)
        existing_rows = self.rows.read() if self.rows.exists else None
        self.rows.upsert(
            latest_deliveries(parsed.accepted, self.feed.key, existing_rows)
        )
        self.merged_files.upsert(file_ids)

    def read(self) -> DataFrame:
        """Return the current table with only its raw columns."""
        return self.rows.read().select(*self.feed.columns)
