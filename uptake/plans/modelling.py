"""Jobs that build the intermediate, feature and mart models, together or individually."""

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import accounts, activity, mart
from uptake.operators.reshape import prepend_literal_columns, union_all
from uptake.sources.tables import write_table
from uptake.warehouse import LAYERS, STORED_LAYERS, Warehouse
from uptake.workspace import output_folder


def build_warehouse(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Build all sixteen models and return their row counts.

    Staging and intermediate models are registered as temporary views for querying in SQL.
    Feature and mart models are materialized in `dest`, overwriting existing tables.
    """
    warehouse = Warehouse(spark, source)
    warehouse.build(output_folder(spark, dest))
    return union_all(
        prepend_literal_columns(
            warehouse.row_count(name),
            model_name=name,
            layer=layer,
            is_stored=layer in STORED_LAYERS,
        )
        for layer, model_names in LAYERS.items()
        for name in model_names
    )


def account_owner(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per account and owner, with statistics for the branch's district."""
    return Warehouse(spark, source).account_owner


def account_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Return every transaction with its account's opening date."""
    return Warehouse(spark, source).account_transactions


def latest_owner_card(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest card issued to an owner of each account."""
    return Warehouse(spark, source).latest_owner_card


def transaction_features(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Materialize and return each account's twelve behavioural features over the full ledger."""
    return _materialize_model(spark, source, dest, "transaction_features")


def account_demographics(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Materialize and return the owner and district features, one row per account and owner."""
    return _materialize_model(spark, source, dest, "account_demographics")


def account_products(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Materialize and return the card and standing-order features of every account."""
    return _materialize_model(spark, source, dest, "account_products")


def propensity_mart(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Materialize and return the 24 features and the label, excluding accounts with a bad loan."""
    return _materialize_model(spark, source, dest, "propensity_mart")


def trend_windows(spark: SparkSession, source: str) -> DataFrame:
    """Return transactions with their account's mean amount in the last and prior 90-day windows."""
    return activity.trend_windows(Warehouse(spark, source).stg_transactions)


def standing_order_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count and mean amount of each account's standing orders."""
    return accounts.standing_order_stats(Warehouse(spark, source).stg_orders)


def loan_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label each loan as good (1), bad (-1) or unknown (null)."""
    return mart.loan_labels(Warehouse(spark, source).stg_loans)


def features_before_loan(spark: SparkSession, source: str) -> DataFrame:
    """Compute behavioural features up to each account's first loan.

    The cutoff prevents target leakage from loan repayments.
    """
    warehouse = Warehouse(spark, source)
    return activity.features_before_loan(
        warehouse.stg_transactions, warehouse.stg_accounts, warehouse.stg_loans
    )


def _materialize_model(
    spark: SparkSession, source: str, dest: str | None, name: str
) -> DataFrame:
    return write_table(Warehouse(spark, source)[name], output_folder(spark, dest), name)
