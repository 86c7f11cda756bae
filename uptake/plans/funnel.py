"""Jobs for the adoption funnel: opened, active, eligible and adopting accounts."""

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import funnel
from uptake.sources import exports
from uptake.sources.tables import read_table, write_table
from uptake.warehouse import Warehouse
from uptake.workspace import output_folder


def export_funnel(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Count the accounts in each stage, write the counts to a table and publish them as CSV."""
    dest = output_folder(spark, dest)
    write_table(Warehouse(spark, source).funnel, dest, "funnel")
    return export_stored_funnel(spark, dest, dest)


def export_stored_funnel(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Publish the materialized funnel table in `source` as CSV without recomputing it."""
    return exports.FUNNEL.write(
        read_table(spark, source, "funnel"), output_folder(spark, dest)
    )


def nested_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute the funnel with adopters limited to eligible accounts, so counts never increase."""
    return funnel.funnel_counts(Warehouse(spark, source).stage_flags, nested=True)


def active_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return the accounts with at least three transactions by day 90 after opening."""
    return Warehouse(spark, source).active_accounts


def funnel_stage_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's funnel stage flags, which can be used to filter eligible accounts."""
    return Warehouse(spark, source).stage_flags


def funnel_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Return the four stages in order, with conversion and drop-off from the previous stage."""
    return funnel.funnel_conversion(Warehouse(spark, source).funnel)


def funnel_by_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Compute the funnel and the adoption rate of eligible accounts by region and opening year."""
    warehouse = Warehouse(spark, source)
    return funnel.funnel_by_cohort(warehouse.stage_flags, warehouse.account_regions)
