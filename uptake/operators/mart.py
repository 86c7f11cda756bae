"""Build the adoption label and the feature mart used for model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.features import LABEL

# Loan statuses: A repaid, B closed unpaid, C active and in good standing, D in arrears.
LOAN_STATUSES = ("A", "B", "C", "D")
GOOD_STATUSES = ("A", "C")
BAD_STATUSES = ("B", "D")


def loan_labels(
    loans: DataFrame,
    good_statuses: Sequence[str] = GOOD_STATUSES,
    bad_statuses: Sequence[str] = BAD_STATUSES,
) -> DataFrame:
    """Return `label_raw` for each staged loan: 1 if good, -1 if bad, otherwise null."""
    status = F.col("loan_status")
    label = F.when(status.isin(*good_statuses), 1).when(status.isin(*bad_statuses), -1)
    return loans.select("loan_id", "account_id", label.alias("label_raw"))


def with_loan_history(df: DataFrame, loans: DataFrame) -> DataFrame:
    """Add non-null `has_good_loan` and `has_bad_loan` flags without duplicating rows."""
    label = F.col("label_raw")
    history = (
        loan_labels(loans)
        .groupBy("account_id")
        .agg(
            F.bool_or(label == 1).alias("has_good_loan"),
            F.bool_or(label == -1).alias("has_bad_loan"),
        )
    )
    return df.join(history, "account_id", "left").fillna(
        False, ["has_good_loan", "has_bad_loan"]
    )


def propensity_mart(
    behaviour: DataFrame, demographics: DataFrame, products: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return the 24 features and the label for each account with postings and no bad loan.

    The three feature tables must have one row per account. The label indicates whether the account
    has a good loan. Accounts with any bad loan are excluded even if they also have a good one, as
    they are unsuitable for both training and targeting.
    """
    features = (
        behaviour.dropna(subset="account_id")
        .join(demographics.drop("opened_date"), "account_id", "left")
        .join(products, "account_id", "left")
    )
    return (
        with_loan_history(features, loans)
        .filter(~F.col("has_bad_loan"))
        .select(*features.columns, F.col("has_good_loan").cast("int").alias(LABEL))
    )
