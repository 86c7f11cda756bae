"""Conversion funnel from account opening to credit product adoption."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.numbers import percent_text
from uptake.operators.mart import with_loan_history
from uptake.operators.reshape import explode_records
from uptake.operators.skew import salted_join

# An account is active if it has at least ACTIVE_POSTINGS postings by ACTIVE_DAYS after opening.
ACTIVE_POSTINGS = 3
ACTIVE_DAYS = 90

# Funnel stages in order: (count column, heading, label used in the next stage's conversion text).
STAGES = (
    ("accounts_opened", "Accounts opened", "opened"),
    ("active_accounts", "Active accounts", "active"),
    ("eligible_accounts", "Eligible accounts", "eligible"),
    ("adopted_accounts", "Adopted credit product", "adopted"),
)


def activity_deadlines(
    accounts: DataFrame, window_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Return each account's `deadline`, the last day of its activation window."""
    return accounts.select(
        "account_id", F.date_add("opened_date", window_days).alias("deadline")
    )


def early_postings(
    transactions: DataFrame,
    accounts: DataFrame,
    window_days: int = ACTIVE_DAYS,
    hot: Mapping | None = None,
) -> DataFrame:
    """Return the account and date of each posting up to `window_days` after opening.

    Postings dated before the account was opened are included.
    """
    postings = transactions.select("account_id", "trans_date")
    deadlines = activity_deadlines(accounts, window_days)
    joined_df = salted_join(
        postings, deadlines, "account_id", "trans_date", how="inner", hot=hot
    )
    return joined_df.filter(F.col("trans_date") <= F.col("deadline")).drop("deadline")


def active_accounts(
    transactions: DataFrame,
    accounts: DataFrame,
    window_days: int = ACTIVE_DAYS,
    min_postings: int = ACTIVE_POSTINGS,
    hot: Mapping | None = None,
) -> DataFrame:
    """Return accounts with at least `min_postings` early postings, with their `early_count`."""
    postings = early_postings(transactions, accounts, window_days, hot)
    counts_df = postings.groupBy("account_id").agg(F.count("*").alias("early_count"))
    return filter_active_accounts(counts_df, min_postings)


def filter_active_accounts(
    counts_df: DataFrame, min_postings: int = ACTIVE_POSTINGS
) -> DataFrame:
    """Keep accounts whose precomputed `early_count` is at least `min_postings`."""
    return counts_df.select("account_id", "early_count").filter(
        F.col("early_count") >= min_postings
    )


def stage_flags(
    accounts: DataFrame, active_df: DataFrame, loans: DataFrame
) -> DataFrame:
    """Flag the funnel stages each account has reached. Eligible means active with no bad loan."""
    joined_df = accounts.join(active_df, "account_id", "left")
    is_active = F.col("early_count").isNotNull()
    return with_loan_history(joined_df, loans).select(
        "account_id",
        is_active.alias("is_active"),
        "has_bad_loan",
        (is_active & ~F.col("has_bad_loan")).alias("is_eligible"),
        F.col("has_good_loan").alias("is_adopted"),
    )


def funnel_counts(flags: DataFrame, nested: bool = False) -> DataFrame:
    """Return a single row with the account count for each stage.

    Adopters are counted regardless of eligibility unless `nested` is set.
    """
    return flags.agg(*_stage_counts(nested))


def funnel_by_cohort(flags: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute funnel counts and the eligible accounts' adoption rate by region and opening year."""
    eligible_adopted = F.count_if(F.col("is_eligible") & F.col("is_adopted"))
    return (
        flags.join(regions, "account_id")
        .groupBy("region", F.year("opened_date").alias("opened_year"))
        .agg(*_stage_counts(nested=False), eligible_adopted.alias("eligible_adopted"))
        .withColumn(
            "adoption_rate", F.try_divide("eligible_adopted", "eligible_accounts")
        )
    )


def funnel_conversion(funnel: DataFrame) -> DataFrame:
    """Unpivot the single-row funnel into ordered stages with stage-to-stage conversion rates."""
    stages, prev_count, prev_label = [], None, None
    for stage_no, (count_col, heading, label) in enumerate(STAGES, start=1):
        count = F.col(count_col)
        if prev_count is None:
            conversion, conversion_text = None, "\N{EM DASH}"
        else:
            conversion = F.try_divide(count, prev_count)
            conversion_text = F.concat(
                percent_text(count, prev_count), F.lit(f" of {prev_label}")
            )
        stages.append(
            {
                "stage_no": stage_no,
                "stage": heading,
                "accounts": count,
                "conversion": conversion,
                "drop_off": 1.0 - F.lit(conversion),
                "conversion_text": conversion_text,
            }
        )
        prev_count, prev_label = count, label
    return funnel.select(explode_records(stages))


def _stage_counts(nested: bool) -> list[Column]:
    is_adopted = (
        F.col("is_adopted") & F.col("is_eligible") if nested else F.col("is_adopted")
    )
    return [
        F.count("*").alias("accounts_opened"),
        F.count_if("is_active").alias("active_accounts"),
        F.count_if("is_eligible").alias("eligible_accounts"),
        F.count_if(is_adopted).alias("adopted_accounts"),
    ]
