"""The 42 data quality checks on the warehouse models, and foreign key checks on the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.features import KEY, LABEL
from uptake.operators import quality
from uptake.operators.accounts import ROLES
from uptake.operators.mart import LOAN_STATUSES
from uptake.operators.reshape import constant_rows, prepend_literal_columns, union_all
from uptake.warehouse import Warehouse

NOT_NULL = {
    "stg_accounts": ("account_id", "district_id", "opened_date"),
    "stg_clients": ("client_id",),
    "stg_dispositions": ("disp_id",),
    "stg_transactions": ("trans_id", "account_id", "amount"),
    "stg_loans": ("loan_id", "account_id"),
    "stg_cards": ("card_id",),
    "stg_districts": ("district_id",),
    "stg_orders": ("order_id",),
    "account_owner": ("account_id",),
    "account_transactions": ("trans_id", "account_id"),
    "latest_owner_card": ("account_id",),
    "transaction_features": ("account_id", "avg_balance", "account_age_days"),
    "account_demographics": ("account_id",),
    "account_products": ("account_id",),
    "propensity_mart": ("account_id", LABEL),
}
# Each model's first column is its primary key. Transaction ids are checked only in staging.
UNIQUE = {
    model: key
    for model, (key, *_) in NOT_NULL.items()
    if model != "account_transactions"
}
ACCEPTED_VALUES = {
    ("stg_loans", "loan_status"): LOAN_STATUSES,
    ("stg_dispositions", "disp_type"): ROLES,
}

# Each check is a (model, column, check name) tuple.
LABEL_IS_BINARY = ("propensity_mart", LABEL, "label_is_binary")
NO_BAD_LOANS = ("propensity_mart", KEY, "no_bad_loans")
CHECKS = (
    *[
        (model, column, "not_null")
        for model, columns in NOT_NULL.items()
        for column in columns
    ],
    *[(model, column, "unique") for model, column in UNIQUE.items()],
    *[(model, column, "accepted_values") for model, column in ACCEPTED_VALUES],
    LABEL_IS_BINARY,
    NO_BAD_LOANS,
)

# Each entry is (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("bank_trans", "account_id", "bank_account", "account_id"),
    ("bank_loan", "account_id", "bank_account", "account_id"),
    ("bank_order", "account_id", "bank_account", "account_id"),
    ("bank_disp", "account_id", "bank_account", "account_id"),
    ("bank_disp", "client_id", "bank_client", "client_id"),
    ("bank_card", "disp_id", "bank_disp", "disp_id"),
    ("bank_account", "district_id", "bank_district", "a1"),
    ("bank_client", "district_id", "bank_district", "a1"),
)


def null_violations(models: Warehouse) -> DataFrame:
    """Return the rows that fail a not-null check, identified by their model's primary key."""
    return union_all(
        prepend_literal_columns(
            quality.not_null(models[model], columns), model_name=model
        ).select("model_name", "column_name", F.col(columns[0]).alias("row_id"))
        for model, columns in NOT_NULL.items()
    )


def find_duplicate_keys(models: Warehouse) -> DataFrame:
    """Return the key values that fail a uniqueness check."""
    return union_all(
        prepend_literal_columns(
            quality.unique(models[model], column), model_name=model, column_name=column
        )
        for model, column in UNIQUE.items()
    )


def find_unaccepted_values(models: Warehouse) -> DataFrame:
    """Return the values that fail an accepted-values check."""
    return union_all(
        prepend_literal_columns(
            quality.accepted_values(models[model], column, values),
            model_name=model,
            column_name=column,
        )
        for (model, column), values in ACCEPTED_VALUES.items()
    )


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the foreign key values in the raw tables that have no parent row."""
    return union_all(
        prepend_literal_columns(
            quality.relationships(
                tables[child], foreign_key, tables[parent], parent_key
            ),
            child_table=child,
            child_column=foreign_key,
            parent_table=parent,
        )
        for child, foreign_key, parent, parent_key in FOREIGN_KEYS
    )


def reference_report(orphans: DataFrame) -> DataFrame:
    """Aggregate `orphan_keys` output into `failures` per foreign key, including zeros."""
    zero_counts = [(child, column, 0) for child, column, *_ in FOREIGN_KEYS]
    schema = "table_name string, column_name string, failures bigint"
    return (
        constant_rows(orphans.sparkSession, zero_counts, schema)
        .union(orphans.select("child_table", "child_column", "row_count"))
        .groupBy(
            "table_name", "column_name", F.lit("relationships").alias("check_name")
        )
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )


def quality_report(models: Warehouse) -> DataFrame:
    """Compute the `failures` count and `passed` flag of every check in a single query."""
    mart = models.propensity_mart
    key_cols = ["model_name", "column_name", "check_name"]
    schema = ", ".join(f"{name} string" for name in key_cols)
    check_results = [
        prepend_literal_columns(
            constant_rows(mart.sparkSession, CHECKS, schema), failures=0
        ),
        prepend_literal_columns(
            null_violations(models), check_name="not_null", failures=1
        ),
        prepend_literal_columns(
            find_duplicate_keys(models), check_name="unique", failures=1
        ),
        prepend_literal_columns(
            find_unaccepted_values(models), check_name="accepted_values", failures=1
        ),
        prepend_literal_columns(
            quality.label_is_binary(mart), **dict(zip(key_cols, LABEL_IS_BINARY))
        ),
        prepend_literal_columns(
            quality.no_bad_loans(mart, models.stg_loans),
            **dict(zip(key_cols, NO_BAD_LOANS)),
        ),
    ]
    return (
        union_all(result.select(*key_cols, "failures") for result in check_results)
        .groupBy(key_cols)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )
