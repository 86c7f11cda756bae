"""Staging views: one per raw table, unfiltered, with renamed columns and parsed values."""

from pyspark.sql import DataFrame, SparkSession

from uptake.warehouse import Warehouse


def stg_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts with their opening date, which is null if it can't be parsed."""
    return Warehouse(spark, source).stg_accounts


def stg_clients(spark: SparkSession, source: str) -> DataFrame:
    """Return clients with gender and age in place of the birth number."""
    return Warehouse(spark, source).stg_clients


def stg_dispositions(spark: SparkSession, source: str) -> DataFrame:
    """Return the client-to-account mapping, with each client's role."""
    return Warehouse(spark, source).stg_dispositions


def stg_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Return all transactions with parsed dates, including resent duplicates."""
    return Warehouse(spark, source).stg_transactions


def stg_loans(spark: SparkSession, source: str) -> DataFrame:
    """Return loans with their grant date."""
    return Warehouse(spark, source).stg_loans


def stg_cards(spark: SparkSession, source: str) -> DataFrame:
    """Return cards with the issue date parsed from loosely formatted text."""
    return Warehouse(spark, source).stg_cards


def stg_districts(spark: SparkSession, source: str) -> DataFrame:
    """Return district statistics as named numeric columns, with invalid values set to null."""
    return Warehouse(spark, source).stg_districts


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return standing orders with their payee, amount and purpose."""
    return Warehouse(spark, source).stg_orders
