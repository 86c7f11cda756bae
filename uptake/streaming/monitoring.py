"""A streaming job that tracks monthly data quality metrics for the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators.staging import stage_transactions
from uptake.sources.keyed_table import KeyedTable
from uptake.streaming.copies import run_stream_with_duplicate_counts
from uptake.streaming.runner import Pace, empty_batch, read_stream
from uptake.warehouse import Warehouse
from uptake.workspace import output_folder


def stream_ledger_checks(
    spark: SparkSession, source: str, dest: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count postings, null and unknown accounts, null amounts and duplicate ids per month.

    Each batch adds its counts to the stored report. Upserts are versioned by batch id, so a
    replayed batch is not double-counted.
    """
    path = f"{output_folder(spark, dest)}/ledger_checks"
    report = KeyedTable(spark, path, ["trans_month"])

    def update_report(batch: DataFrame, batch_id: int) -> None:
        counts = _batch_counts(batch, Warehouse(spark, source).stg_accounts)
        if report.exists:
            counts = counts.unionByName(report.read())
        totals = [
            F.sum(name).alias(name) for name in counts.drop("trans_month").columns
        ]
        report.upsert(counts.groupBy("trans_month").agg(*totals), batch_id)

    month = F.coalesce(
        F.left(F.col("trans_date").cast("string"), F.lit(7)), F.lit("unknown")
    )
    postings = stage_transactions(
        read_stream(spark, source, "bank_trans", pace)
    ).select("trans_id", month.alias("trans_month"), "account_id", "amount")
    run_stream_with_duplicate_counts(
        postings, update_report, f"{path}_checkpoint", pace
    )
    if report.exists:
        return report.read()
    empty_df = empty_batch(postings).selectExpr(
        "*", "0L AS copies", "0L AS earlier_copies"
    )
    return _batch_counts(empty_df, Warehouse(spark, source).stg_accounts)


def _batch_counts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return quality counts per month and account, aggregating before the join to avoid skew."""
    copies = F.col("copies")
    prior_copies = F.col("earlier_copies")
    counts = postings.groupBy("trans_month", "account_id").agg(
        F.sum(copies).alias("row_count"),
        F.sum(F.when(F.isnull("amount"), copies).otherwise(0)).alias("null_amounts"),
        # Count each duplicate id once, in the batch that contains its second occurrence.
        F.count_if((prior_copies < 2) & (prior_copies + copies >= 2)).alias(
            "repeated_ids"
        ),
    )
    known_accounts = accounts.select("account_id", F.lit(True).alias("is_known"))
    row_count = F.col("row_count")
    is_missing = F.isnull("account_id")
    return counts.join(known_accounts, "account_id", "left").select(
        "trans_month",
        "row_count",
        F.when(is_missing, row_count).otherwise(0).alias("null_accounts"),
        F.when(~is_missing & F.isnull("is_known"), row_count)
        .otherwise(0)
        .alias("unknown_accounts"),
        "null_amounts",
        "repeated_ids",
    )
