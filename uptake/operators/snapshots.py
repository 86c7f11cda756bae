"""Point-in-time snapshots of the behavioural features at past quarter ends."""

import datetime
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.dates import quarter_end, quarter_number
from uptake.operators.activity import (
    behaviour_features,
    daily_activity,
    running_summaries,
)


class QuarterEnd(NamedTuple):
    """The latest posting date as of a quarter end, and a digest of that snapshot's input data."""

    latest_date: datetime.date
    digest: str


def snapshot_calendar(
    transactions: DataFrame, accounts: DataFrame
) -> dict[datetime.date, QuarterEnd]:
    """Return a `QuarterEnd` for each quarter that the ledger spans, keyed by quarter-end date.

    Dates span a century, so there are at most 400 entries. Each digest holds the cumulative posting
    count and a checksum of those postings and their accounts' opening dates.
    """

    def checksum(*columns: str) -> Column:
        # Spark's hashes skip nulls, so add null flags to detect a value shifting between columns.
        hash_inputs = [
            expr for name in columns for expr in (F.col(name), F.isnull(name))
        ]
        return F.sum(F.xxhash64(*hash_inputs).cast("decimal(20,0)")).alias("checksum")

    with_quarter = transactions.withColumn(
        "quarter", quarter_number(F.col("trans_date"))
    )
    by_account = (
        with_quarter.dropna(subset="trans_date")
        .groupBy("account_id", "quarter")
        .agg(
            F.max("trans_date").alias("latest"),
            F.count("*").alias("postings"),
            checksum("trans_date", "trans_type", "amount", "balance"),
        )
    )
    by_quarter = (
        by_account.join(
            accounts.select("account_id", "opened_date"), "account_id", "left"
        )
        .groupBy("quarter")
        .agg(
            F.max("latest"),
            F.sum("postings"),
            checksum("account_id", "opened_date", "checksum"),
        )
    )
    quarter_stats = {quarter_no: stats for quarter_no, *stats in by_quarter.collect()}

    calendar = {}
    latest_date = None
    total_postings = 0
    total_checksum = 0
    for quarter_no in range(
        min(quarter_stats, default=0), max(quarter_stats, default=-1) + 1
    ):
        latest_date, postings, hash_sum = quarter_stats.get(
            quarter_no, (latest_date, 0, 0)
        )
        total_postings = total_postings + postings
        total_checksum = total_checksum + int(hash_sum)
        year, quarter = divmod(quarter_no + 1, 4)
        last_day = datetime.date(year, 3 * quarter + 1, 1) - datetime.timedelta(days=1)
        calendar[last_day] = QuarterEnd(
            latest_date, f"{total_postings} postings, checksum {total_checksum}"
        )
    return calendar


def feature_snapshots(
    transactions: DataFrame,
    accounts: DataFrame,
    calendar: Mapping[datetime.date, QuarterEnd],
) -> DataFrame:
    """Compute every account's features as of each date in a full or partial `snapshot_calendar`.

    The ledger is scanned once, regardless of the number of snapshots. Each running summary is valid
    from one posting date to the account's next, and is exploded only to quarter ends in that range.
    """
    last_snapshot = F.lit(max(calendar, default=None)).cast("date")
    history = transactions.dropna(subset="account_id").filter(
        F.col("trans_date") <= last_snapshot
    )
    start = quarter_number(F.col("last_date"))
    end = F.coalesce(
        quarter_number(F.col("next_date")) - 1, quarter_number(last_snapshot)
    )
    summaries = (
        running_summaries(daily_activity(history))
        .withColumn("quarter", F.explode(F.when(start <= end, F.sequence(start, end))))
        .withColumn("snapshot_date", quarter_end(F.col("quarter")))
        .filter(F.col("snapshot_date").isin(list(calendar)))
    )
    latest_dates = F.map_from_arrays(
        F.lit(list(calendar.keys())).cast("array<date>"),
        F.lit([quarter.latest_date for quarter in calendar.values()]).cast(
            "array<date>"
        ),
    )
    as_of = latest_dates[F.col("snapshot_date")]
    return behaviour_features(
        summaries, accounts, as_of, keys=("snapshot_date", "account_id")
    )
