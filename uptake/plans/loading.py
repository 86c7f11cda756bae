"""Jobs that ingest delivered files into raw tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import parsing
from uptake.operators.quality import control_totals, table_row_counts
from uptake.operators.reshape import (
    explode_records,
    constant_rows,
    prepend_literal_columns,
    union_all,
)
from uptake.session import run_concurrently
from uptake.sources import deliveries
from uptake.sources.filesystem import count_input_files
from uptake.sources.tables import (
    FEEDS,
    LEDGER_FEED,
    Feed,
    read_table,
    write_table,
    write_tables,
)
from uptake.workspace import output_folder

REJECTED_LINES = "rejected_lines"


def load_raw_tables(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Load the files in the `bank_file` table into the eight raw tables, overwriting them.

    Malformed lines go to the `rejected_lines` table. No other cleaning or deduplication is applied.
    Returns the file, row and rejected line counts for each table.
    """
    files = _read_delivered_files(spark, source, FEEDS)
    filters = {feed: F.col("file_name") == feed.file_name for feed in FEEDS}
    counts = [
        {"table_name": feed.name, "file_count": F.count_if(filters[feed])}
        for feed in FEEDS
    ]
    tables = _load(
        spark, lambda feed: deliveries.file_lines(files.filter(filters[feed])), dest
    )
    row_counts = table_row_counts({feed.name: tables[feed.table] for feed in FEEDS})
    return _report(
        files.agg(explode_records(counts)), row_counts, tables[REJECTED_LINES]
    )


def load_raw_files(
    spark: SparkSession, source: str, dest: str | None = None, subfolders: bool = False
) -> DataFrame:
    """Load raw tables like `load_raw_tables`, but from files of any size on disk.

    `source` must contain `account.csv` and the seven other feeds, each a file or a folder of files
    with headers. With `subfolders`, files with these names are loaded recursively and missing feeds
    are allowed. The returned report also includes control totals.
    """
    text_dfs = {
        feed: (
            deliveries.read_text_files(spark, source, feed.file_name)
            if subfolders
            else deliveries.read_text_files(spark, f"{source}/{feed.file_name}")
        )
        for feed in FEEDS
    }
    counts = [
        (feed.name, count_input_files(text_df)) for feed, text_df in text_dfs.items()
    ]
    file_counts = constant_rows(spark, counts, "table_name string, file_count bigint")
    tables = _load(spark, lambda feed: deliveries.read_lines(text_dfs[feed]), dest)
    totals = control_totals({feed.name: tables[feed.table] for feed in FEEDS})
    return _report(file_counts, totals, tables[REJECTED_LINES])


def read_ledger_files(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Parse delivered ledger files into typed rows, writing malformed lines to `rejected_lines`."""
    lines = deliveries.file_lines(_read_delivered_files(spark, source, [LEDGER_FEED]))
    parsed = parsing.parse_lines(lines, LEDGER_FEED.columns)
    write_table(parsed.rejected, output_folder(spark, dest), REJECTED_LINES)
    return parsed.accepted.drop("line_no")


def infer_file_schemas(spark: SparkSession, source: str) -> DataFrame:
    """Infer column types from all values in the delivered files, with value counts per type."""
    files = _read_delivered_files(spark, source, FEEDS)
    return parsing.infer_schemas(
        deliveries.file_headers(files), deliveries.file_lines(files)
    )


def _read_delivered_files(
    spark: SparkSession, source: str, feeds: Sequence[Feed]
) -> DataFrame:
    file_names = [feed.file_name for feed in feeds]
    return read_table(spark, source, "bank_file").filter(
        F.col("file_name").isin(file_names)
    )


def _load(
    spark: SparkSession, lines_of: Callable[[Feed], DataFrame], dest: str | None
) -> dict[str, DataFrame]:
    def parse_feed(feed: Feed) -> parsing.ParsedLines:
        return parsing.parse_lines(lines_of(feed), feed.columns)

    parsed = run_concurrently(spark, parse_feed, FEEDS)
    tables = {feed.table: parsed[feed].accepted.select(*feed.columns) for feed in FEEDS}
    rejected_df = union_all(
        prepend_literal_columns(parsed[feed].rejected, table_name=feed.name)
        for feed in FEEDS
    )
    return write_tables(
        spark, {REJECTED_LINES: rejected_df, **tables}, output_folder(spark, dest)
    )


def _report(
    file_counts: DataFrame, table_stats: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    rejected_counts = rejected_df.groupBy("table_name").agg(
        F.count("*").alias("rejected_count")
    )
    report = (
        file_counts.join(table_stats, "table_name")
        .join(rejected_counts, "table_name", "left")
        .fillna(0)
    )
    leading_columns = ["table_name", "file_count", "row_count", "rejected_count"]
    return report.select(*leading_columns, *report.drop(*leading_columns).columns)
