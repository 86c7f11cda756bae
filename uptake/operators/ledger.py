"""Enrich, deduplicate and validate ledger postings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.dates import parse_yymmdd
from uptake.operators.reshape import (
    explode_records,
    last_per_key,
    repeat_rows,
    semi_join_keys,
    anti_join_keys,
)
from uptake.operators.skew import MAX_BROADCAST_IDS, with_membership_flag, salted_join
from uptake.operators.staging import stage_transactions
from uptake.workspace import checkpointed

POSTING_COLUMNS = (
    "trans_id",
    "account_id",
    "trans_date",
    "trans_type",
    "amount",
    "balance",
    "k_symbol",
)


def account_transactions(
    transactions: DataFrame, accounts: DataFrame, hot_keys: Mapping | None = None
) -> DataFrame:
    """Add the account's opening date to each staged posting, or null if the account is unknown."""
    opening_dates = accounts.select("account_id", "opened_date")
    postings = transactions.select(*POSTING_COLUMNS)
    return salted_join(
        postings, opening_dates, "account_id", spread_by="trans_id", hot=hot_keys
    )


def deduplicate_postings(
    raw_ledger: DataFrame, broadcast_limit: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return one raw row per `trans_id`, with its occurrence count in `copies`.

    Duplicates should be identical, since corrections arrive as deliveries. If they differ, the
    smallest row is kept. A hash aggregate on the ids alone finds the duplicated ids. If there are
    at most `broadcast_limit` of them, only their rows are shuffled and sorted.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        details = F.struct(*df.drop("trans_id").columns)
        return (
            df.groupBy("trans_id")
            .agg(F.min(details).alias("details"), F.count("*").alias("copies"))
            .select("trans_id", "details.*", "copies")
        )

    duplicate_ids = checkpointed(
        raw_ledger.groupBy("trans_id").count().filter("count > 1").drop("count")
    )
    if duplicate_ids.count() > broadcast_limit:
        return deduplicate(raw_ledger)
    unique_df = anti_join_keys(raw_ledger, F.broadcast(duplicate_ids)).withColumn(
        "copies", F.lit(1)
    )
    return deduplicate(
        semi_join_keys(raw_ledger, F.broadcast(duplicate_ids))
    ).unionByName(unique_df)


def latest_deliveries(
    incoming: DataFrame, key: str, existing: DataFrame | None = None
) -> DataFrame:
    """Return the latest incoming record per `key`, unless `existing` has that or a newer version.

    Versions are ordered by `file_id`, then `line_no`. Existing rows that were not loaded from a
    file have neither and are superseded by any incoming record.
    """
    version_cols = ["file_id", "line_no"]
    latest = last_per_key(incoming, [key], version_cols)
    if existing is None:
        return latest
    # This predicate is pushed down, so the scan skips all files written before these deliveries.
    min_file_id = incoming.agg(F.min("file_id")).first()[0]
    existing_versions = existing.filter(F.col("file_id") >= F.lit(min_file_id))
    existing_versions = existing_versions.select(
        key, F.struct(*version_cols).alias("rival")
    )
    is_newer = F.col("rival").isNull() | (F.struct(*version_cols) > F.col("rival"))
    return (
        latest.join(existing_versions, key, "left")
        .filter(is_newer)
        .select(latest.columns)
    )


def quarantine(
    raw_ledger: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the raw ledger into valid staged rows and rejected raw rows with a `reason`.

    Every ledger row appears in exactly one of the two outputs.
    """
    reason = (
        F.when(F.col("account_id").isNull(), "null_account")
        .when(F.col("is_unknown"), "unknown_account")
        .when(parse_yymmdd(F.col("date")).isNull(), "bad_date")
        .when(F.col("amount").isNull(), "null_amount")
    )
    account_ids = raw_ledger.select("account_id").dropna().distinct()
    unknown_ids = account_ids.join(accounts, "account_id", "left_anti")
    postings = with_membership_flag(
        deduplicate_postings(raw_ledger), unknown_ids, "is_unknown", "trans_id"
    )
    checked_df = checkpointed(postings.withColumn("reason", reason).drop("is_unknown"))

    valid_df = stage_transactions(checked_df.filter(F.col("reason").isNull()))
    rejections = explode_records(
        [
            {"reason": F.col("reason"), "rows": 1},
            {"reason": "repeat", "rows": F.col("copies") - 1},
        ]
    )
    rejected_df = checked_df.select(*raw_ledger.columns, rejections).filter(
        F.col("reason").isNotNull()
    )
    return valid_df, repeat_rows(rejected_df, "rows")
