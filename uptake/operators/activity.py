"""Compute the twelve behavioural features from a summary of each account's transactions.

For a full ledger, `ledger_summary` uses the lifetime totals, which are partially aggregated before
the shuffle, and joins three ledger columns to each account's last date to compute the trend.

Snapshots, incremental refreshes and streaming need totals that can be merged in any grouping:

1. `daily_activity` aggregates transactions to one row per account and day. Partial aggregation
   before the shuffle and the date in the grouping key limit skew from high-volume accounts.
2. `summarize` rolls up an account's daily rows into one. Two-digit years span a century, so its
   window never exceeds 36,526 rows, regardless of the account's transaction count.

In both cases, `behaviour_features` derives the features from the summary.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from uptake.features import TRANSACTION_FEATURES
from uptake.functions.dates import days_between, month_boundaries
from uptake.functions.numbers import cents, exact_sums, mean_money
from uptake.operators.skew import hot_keys_from_counts, salted_join
from uptake.workspace import checkpointed

# Transaction types: credit (PRIJEM), debit (VYDAJ) and cash withdrawal (VYBER).
CREDIT_TYPES = ("PRIJEM",)
DEBIT_TYPES = ("VYDAJ", "VYBER")

# The trend compares the mean amount 0 to 90 days before an account's last transaction with the
# mean amount 91 to 180 days before it.
TREND_DAYS = 90

_RECENCY_COLUMN = "days_since_last_transaction"

# The function that merges each partial aggregate. `balance_scatter`, the sum of squared deviations
# from the mean balance, must first be adjusted by `_squared_deviation_increment`.
_ROLLUP_AGGREGATES = {
    "postings": F.sum,
    "amounts": F.sum,
    "amount_cents": F.sum,
    "credit_cents": F.sum,
    "debit_cents": F.sum,
    "balances": F.sum,
    "balance_cents": F.sum,
    "balance_scatter": F.sum,
    "min_balance": F.min,
}


def transaction_features(
    transactions: DataFrame, accounts: DataFrame, trend_days: int = TREND_DAYS
) -> DataFrame:
    """Compute behavioural features for every account id in the ledger; null ids form one row."""
    account_totals = lifetime_totals(transactions)
    summary = ledger_summary(transactions, account_totals, trend_days=trend_days)
    return behaviour_features(summary, accounts, latest_date(account_totals))


def lifetime_totals(transactions: DataFrame) -> DataFrame:
    """Checkpoint each account's totals and last date. The result is independent of partitioning."""
    totals = _total_aggregates() | {
        "balance_scatter": _exact_sum_squared_deviations(),
        "last_date": F.max("trans_date"),
    }
    aggregates = [total.alias(name) for name, total in totals.items()]
    return checkpointed(transactions.groupBy("account_id").agg(*aggregates))


def latest_date(summary: DataFrame) -> Column:
    """Return the latest transaction date across all accounts as a scalar subquery."""
    return summary.agg(F.max("last_date")).scalar()


def ledger_summary(
    transactions: DataFrame,
    account_totals: DataFrame,
    deadlines: DataFrame | None = None,
    hot: Mapping | None = None,
    trend_days: int = TREND_DAYS,
) -> DataFrame:
    """Add the two trend means to `lifetime_totals`, with one shuffle of the column-pruned ledger.

    Given a `deadline` per account, the same pass counts the transactions up to it as `early_count`.
    """
    age = F.datediff("last_date", "trans_date")

    def mean_amount(min_age_days: int, max_age_days: int) -> Column:
        amount = F.when(age.between(min_age_days, max_age_days), F.col("amount"))
        return mean_money(F.sum(cents(amount)), F.count(amount))

    dates = account_totals.select("account_id", "last_date")
    is_relevant = age <= 2 * trend_days
    aggregates = [
        mean_amount(0, trend_days).alias("recent_mean"),
        mean_amount(trend_days + 1, 2 * trend_days).alias("prior_mean"),
    ]
    if deadlines is not None:
        is_early = F.col("trans_date") <= F.col("deadline")
        dates = dates.join(deadlines, "account_id", "left")
        is_relevant = is_relevant | is_early
        aggregates.append(F.count_if(is_early).alias("early_count"))

    postings = transactions.select("account_id", "trans_date", "amount")
    hot = find_hot_accounts(account_totals) if hot is None else hot
    joined = salted_join(
        postings, dates, "account_id", "trans_date", "inner", hot, narrow=True
    )
    period_stats = joined.filter(is_relevant).groupBy("account_id").agg(*aggregates)
    return account_totals.join(period_stats, "account_id", "left")


def find_hot_accounts(account_totals: DataFrame) -> dict:
    """Find the ledger's hot keys from its `lifetime_totals`, avoiding another ledger scan."""
    return hot_keys_from_counts(account_totals.select("account_id", "postings"))


def features_before_loan(
    transactions: DataFrame, accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Compute behavioural features from the transactions before each account's first loan.

    Repayments appear in the ledger, so features over the full history would leak the label. An
    account without a dated loan keeps all its transactions.
    """
    cutoff = F.col("cutoff_date")
    cutoffs = loans.groupBy("account_id").agg(F.min("loan_date").alias("cutoff_date"))
    daily_totals = daily_activity(transactions).join(cutoffs, "account_id", "left")
    before_cutoff = daily_totals.filter(
        cutoff.isNull() | (F.col("trans_date") < cutoff)
    )
    summary = checkpointed(summarize(before_cutoff, cutoff_date=F.first(cutoff)))
    as_of = F.coalesce(cutoff, latest_date(summary))
    return behaviour_features(
        summary.dropna(subset="account_id"),
        accounts,
        as_of,
        keys=("account_id", "cutoff_date"),
    )


def trend_windows(transactions: DataFrame, trend_days: int = TREND_DAYS) -> DataFrame:
    """Join each transaction to its account's last date and mean amounts in both trend periods."""
    account_totals = lifetime_totals(transactions)
    hot = find_hot_accounts(account_totals)
    trends = ledger_summary(
        transactions, account_totals, hot=hot, trend_days=trend_days
    ).select(
        "account_id",
        F.col("last_date").alias("max_trans_date"),
        F.col("recent_mean").alias(f"avg_amount_last_{trend_days}d"),
        F.col("prior_mean").alias(f"avg_amount_prior_{trend_days}d"),
        F.try_divide("recent_mean", "prior_mean").alias("transaction_trend"),
    )
    postings = transactions.select("trans_id", "account_id", "trans_date")
    return salted_join(postings, trends, "account_id", spread_by="trans_id", hot=hot)


def daily_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by account and day. Null dates form one extra row per account."""
    aggregates = [total.alias(name) for name, total in _total_aggregates().items()]
    return transactions.groupBy("account_id", "trans_date").agg(*aggregates)


def summarize(
    activity: DataFrame, trend_days: int = TREND_DAYS, **extra: Column
) -> DataFrame:
    """Return each account's totals, last date, two trend means and any `extra` aggregates."""
    # In descending date order the running max is the overall max, so both columns share one frame.
    desc_window = _cumulative_window(
        Window.partitionBy("account_id").orderBy(F.desc("trans_date"))
    )
    daily_totals = activity.withColumns(
        {
            "age": F.datediff(F.max("trans_date").over(desc_window), "trans_date"),
            "balance_scatter": _squared_deviation_increment(desc_window),
        }
    )

    def mean_amount(min_age_days: int, max_age_days: int) -> Column:
        in_period = F.col("age").between(min_age_days, max_age_days)
        return mean_money(
            F.sum(F.when(in_period, F.col("amount_cents"))),
            F.sum(F.when(in_period, F.col("amounts"))),
        )

    return daily_totals.groupBy("account_id").agg(
        *[agg_func(name).alias(name) for name, agg_func in _ROLLUP_AGGREGATES.items()],
        F.max("trans_date").alias("last_date"),
        mean_amount(0, trend_days).alias("recent_mean"),
        mean_amount(trend_days + 1, 2 * trend_days).alias("prior_mean"),
        *[aggregate.alias(name) for name, aggregate in extra.items()],
    )


def running_summaries(activity: DataFrame, trend_days: int = TREND_DAYS) -> DataFrame:
    """Return each account's summary as of each non-null activity date, valid until `next_date`."""
    date_window = Window.partitionBy("account_id").orderBy("day_number")
    daily_totals = (
        activity.dropna(subset="trans_date")
        .withColumn("day_number", F.unix_date("trans_date"))
        .withColumn(
            "balance_scatter",
            _squared_deviation_increment(_cumulative_window(date_window)),
        )
    )

    def mean_amount(min_age_days: int, max_age_days: int) -> Column:
        period = date_window.rangeBetween(-max_age_days, -min_age_days)
        return mean_money(
            F.sum("amount_cents").over(period), F.sum("amounts").over(period)
        )

    return daily_totals.select(
        "account_id",
        *[
            agg_func(name).over(_cumulative_window(date_window)).alias(name)
            for name, agg_func in _ROLLUP_AGGREGATES.items()
        ],
        F.col("trans_date").alias("last_date"),
        mean_amount(0, trend_days).alias("recent_mean"),
        mean_amount(trend_days + 1, 2 * trend_days).alias("prior_mean"),
        F.lead("trans_date").over(date_window).alias("next_date"),
    )


def compact_old_activity(
    activity: DataFrame, trend_days: int = TREND_DAYS
) -> DataFrame:
    """Compact each account's activity to at most `2 * trend_days + 2` rows with the same summary.

    New transactions only move the trend periods forward. Rows older than both periods no longer
    need a date, so they are merged into the null-date row. Rows with the same date are also merged.
    """
    last_date = F.max("trans_date").over(Window.partitionBy("account_id"))
    is_in_trend = F.datediff(last_date, "trans_date") <= 2 * trend_days
    day_window = _cumulative_window(
        Window.partitionBy("account_id", "trans_date").orderBy("balance_cents")
    )
    return (
        activity.withColumn("trans_date", F.when(is_in_trend, F.col("trans_date")))
        .withColumn("balance_scatter", _squared_deviation_increment(day_window))
        .groupBy("account_id", "trans_date")
        .agg(
            *[
                agg_func(name).alias(name)
                for name, agg_func in _ROLLUP_AGGREGATES.items()
            ]
        )
    )


def behaviour_features(
    summary: DataFrame,
    accounts: DataFrame,
    as_of: Column,
    keys: tuple[str, ...] = ("account_id",),
) -> DataFrame:
    """Return `keys` and the twelve features per summary row, with recency relative to `as_of`."""
    opened_date = F.col("opened_date")
    last_date = F.col("last_date")
    variance = F.try_divide("balance_scatter", F.col("balances") - 1)
    # Transactions with a null account id are unrelated to each other, so their trend is null.
    trend = F.when(
        F.col("account_id").isNotNull(), F.try_divide("recent_mean", "prior_mean")
    )
    features = {
        "total_transaction_count": F.col("postings"),
        "account_age_days": days_between(opened_date, last_date),
        "avg_monthly_transaction_count": F.try_divide(
            "postings", month_boundaries(opened_date, last_date)
        ),
        "avg_transaction_amount": mean_money(F.col("amount_cents"), F.col("amounts")),
        "total_credit_amount": F.col("credit_cents") / 100,
        "total_debit_amount": F.col("debit_cents") / 100,
        "credit_debit_ratio": F.try_divide("credit_cents", "debit_cents"),
        "avg_balance": mean_money(F.col("balance_cents"), F.col("balances")),
        "balance_volatility": F.sqrt(variance) / 100,
        "min_balance_ever": F.col("min_balance"),
        "days_since_last_transaction": days_between(last_date, as_of),
        "transaction_trend": trend,
    }
    return summary.join(
        accounts.select("account_id", "opened_date"), "account_id", "left"
    ).select(*keys, *[value.alias(name) for name, value in features.items()])


def persistent_features(
    summary: DataFrame, accounts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the features as stored in upserted tables, with `last_date` in place of recency.

    Each row then changes only with the account's own transactions, not with every new ledger date.
    """
    keys = ("account_id", "last_date", *extra_columns)
    return behaviour_features(summary, accounts, F.col("last_date"), keys).drop(
        _RECENCY_COLUMN
    )


def current_features(stored_features: DataFrame) -> DataFrame:
    """Derive every account's twelve features from the `persistent_features` of the full ledger.

    The row with a null account id counts towards the latest date but is excluded from the result.
    """
    recency = days_between(F.col("last_date"), latest_date(stored_features))
    account_features = stored_features.dropna(subset="account_id")
    return account_features.withColumn(_RECENCY_COLUMN, recency).select(
        "account_id", *TRANSACTION_FEATURES
    )


def _total_aggregates() -> dict[str, Column]:
    amount = cents(F.col("amount"))
    balance = cents(F.col("balance"))
    trans_type = F.col("trans_type")
    return {
        "postings": F.count("*"),
        "amounts": F.count("amount"),
        "amount_cents": F.sum(amount),
        "credit_cents": F.sum(
            F.when(trans_type.isin(*CREDIT_TYPES), amount).otherwise(0)
        ),
        "debit_cents": F.sum(
            F.when(trans_type.isin(*DEBIT_TYPES), amount).otherwise(0)
        ),
        "balances": F.count("balance"),
        "balance_cents": F.sum(balance),
        "balance_scatter": F.var_pop(balance) * F.count("balance"),
        "min_balance": F.min("balance"),
    }


def _exact_sum_squared_deviations() -> Column:
    """Compute the sum of squared balance deviations from exact sums of cents and their squares.

    Falls back to floating point only if balances have fractional cents or overflow 38 digits.
    """
    balance = cents(F.col("balance"))
    count = F.count("balance")
    decimal_type = "decimal(38,0)"
    whole_cents = F.when(balance == F.rint(balance), balance.try_cast("long"))
    total, sum_squares = exact_sums(whole_cents)
    # Centre on an integer near the mean, so only a small correction term is subject to rounding.
    centre = (
        F.rint(F.try_divide(total.cast("double"), count))
        .try_cast("long")
        .cast(decimal_type)
    )
    residual = total - centre * count
    centred_squares = F.try_subtract(
        sum_squares, F.try_multiply(centre, total + residual)
    ).cast("double")
    squared_deviations = centred_squares - F.try_divide(
        residual.cast("double") ** 2, count
    )
    return F.coalesce(
        F.when(F.count(whole_cents) == count, squared_deviations),
        _total_aggregates()["balance_scatter"],
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _squared_deviation_increment(window: WindowSpec) -> Column:
    """Return a row's contribution to the running sum of squared balance deviations.

    Applies the update formula of Chan, Golub and LeVeque (1979) over a cumulative `window`. All
    terms are non-negative, which avoids catastrophic cancellation for large, near-constant balances.
    """
    count = F.col("balances")
    total = F.col("balance_cents")
    running_count = F.sum(count).over(window)
    running_total = F.sum(total).over(window)
    delta = F.try_divide(total, count) - F.try_divide(running_total, running_count)
    between_group_term = F.try_divide(
        delta * delta * count * running_count, running_count - count
    )
    return F.col("balance_scatter") + F.zeroifnull(between_group_term)
