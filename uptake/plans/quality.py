"""Jobs that run data quality checks on the raw tables and the models built from them.

Where a job accepts `built`, it is the path to a warehouse whose materialized tables are checked.
If omitted, the feature and mart models are first computed from `source`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake import expectations
from uptake.errors import ChecksFailed
from uptake.operators import ledger, quality
from uptake.operators.reshape import prepend_literal_columns, union_all
from uptake.sources.tables import read_raw_tables, read_table, write_table, write_tables
from uptake.warehouse import LAYERS, Warehouse
from uptake.workspace import checkpointed, output_folder

log = logging.getLogger(__name__)


def quality_report(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    built: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all 42 data quality checks, then write and return the failure count for each.

    With `strict`, failures raise `ChecksFailed` after the full report is written.
    """
    report = _data_checks(spark, source, built)
    report = write_table(report, output_folder(spark, dest), "quality_report")
    _warn_or_raise_on_failures(report, "model_name", strict)
    return report


def check_warehouse(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    built: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the 42 data quality checks and the eight foreign-key checks, and return all 50 results.

    Results are written to `quality_report` and `reference_report`, and unmatched foreign keys to
    `orphan_keys`. With `strict`, failures raise `ChecksFailed` after all three are written.
    """
    orphans = checkpointed(orphan_keys(spark, source))
    tables = {
        "quality_report": _data_checks(spark, source, built),
        "reference_report": expectations.reference_report(orphans),
        "orphan_keys": orphans,
    }
    stored_tables = write_tables(spark, tables, output_folder(spark, dest))
    checks = stored_tables["quality_report"].withColumnRenamed(
        "model_name", "table_name"
    )
    report = prepend_literal_columns(checks, report_name="quality").unionByName(
        prepend_literal_columns(
            stored_tables["reference_report"], report_name="references"
        )
    )
    _warn_or_raise_on_failures(report, "table_name", strict)
    return report


def null_violations(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return the model rows that violate a not-null check."""
    return expectations.null_violations(Warehouse(spark, source, built))


def duplicate_keys(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return the duplicate key values in each model."""
    return expectations.find_duplicate_keys(Warehouse(spark, source, built))


def unaccepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the loan statuses and account roles that are not among the accepted values."""
    return expectations.find_unaccepted_values(Warehouse(spark, source))


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the foreign keys in the raw tables that have no matching parent row."""
    return expectations.orphan_keys(read_raw_tables(spark, source))


def quarantine_ledger(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Split the ledger and write it to `clean_transactions` and `quarantined_transactions`.

    Returns quarantined row counts by transaction ID and reason.
    """
    clean_df, quarantined_df = ledger.quarantine(
        read_table(spark, source, "bank_trans"),
        read_table(spark, source, "bank_account"),
    )
    tables = {
        "clean_transactions": clean_df,
        "quarantined_transactions": quarantined_df,
    }
    stored_df = write_tables(spark, tables, output_folder(spark, dest))[
        "quarantined_transactions"
    ]
    return stored_df.groupBy("trans_id", "reason").agg(F.count("*").alias("row_count"))


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each raw table for reconciliation against the bank's reported counts."""
    return quality.table_row_counts(read_raw_tables(spark, source))


def key_counts_approx(spark: SparkSession, source: str) -> DataFrame:
    """Return row, null and approximate distinct counts per key column as a cheap post-load check.

    The key columns are each raw table's first column and `account_id`, if present.
    """
    counts = []
    for name, df in read_raw_tables(spark, source).items():
        key_columns = [
            column for column in df.columns if column in (df.columns[0], "account_id")
        ]
        counts.append(
            prepend_literal_columns(
                quality.key_counts(df, key_columns), table_name=name
            )
        )
    return union_all(counts)


def _data_checks(spark: SparkSession, source: str, built: str | None) -> DataFrame:
    warehouse = Warehouse(spark, source, built)
    if built is None:
        # Several checks read each model, so materialize them to avoid re-aggregating the ledger.
        temp_dir = output_folder(spark, None)
        warehouse.summarize_ledger()
        warehouse.store(LAYERS["features"], temp_dir)
        warehouse.store(("propensity_mart",), temp_dir)
    return expectations.quality_report(warehouse)


def _warn_or_raise_on_failures(report: DataFrame, table: str, strict: bool) -> None:
    check_id = F.concat_ws(".", table, "column_name", "check_name")
    if failed_checks := sorted(
        row[0] for row in report.filter(~F.col("passed")).select(check_id).collect()
    ):
        if strict:
            raise ChecksFailed(failed_checks)
        log.warning("data checks failed: %s", ", ".join(failed_checks))
