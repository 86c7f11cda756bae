"""Streaming jobs that maintain one row per account.

The stored row serves as the state. It is bounded in size and is merged with each micro-batch after
the batch is pre-aggregated by account and day. A per-key stateful function would instead send all
of a hot account's postings to one task. Upserts are versioned by batch id, so they are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.features import KEY
from uptake.operators import activity
from uptake.operators.funnel import ACTIVE_POSTINGS, early_postings
from uptake.operators.staging import stage_transactions
from uptake.sources.keyed_table import KeyedTable
from uptake.streaming.runner import Pace, empty_batch, read_stream, run_stream
from uptake.warehouse import Warehouse
from uptake.workspace import checkpointed, output_folder


def stream_transaction_features(
    spark: SparkSession, source: str, dest: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update each account's twelve behavioural features as postings arrive.

    Each account row also stores daily totals for its two trend periods and a single total for all
    earlier activity, so historical postings never need to be reread.
    """
    path = f"{output_folder(spark, dest)}/streamed_features"
    table = KeyedTable(spark, path, [KEY])

    def build_updates(batch: DataFrame) -> DataFrame:
        daily = activity.daily_activity(batch)
        if table.exists:
            daily = checkpointed(daily)
            daily = daily.unionByName(
                table.read(keys=daily).select(KEY, F.inline("days"))
            )
        compacted = activity.compact_old_activity(daily)
        with_day_struct = compacted.withColumn(
            "day", F.struct(*compacted.drop(KEY).columns)
        )
        summary = activity.summarize(with_day_struct, days=F.collect_list("day"))
        accounts = Warehouse(spark, source).stg_accounts
        return activity.persistent_features(summary, accounts, "days")

    postings = stage_transactions(read_stream(spark, source, "bank_trans", pace))
    return activity.current_features(
        _run_upsert_stream(postings, build_updates, table, f"{path}_checkpoint", pace)
    )


def stream_active_accounts(
    spark: SparkSession, source: str, dest: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Identify active accounts and their activation dates as postings arrive.

    Each account row stores its count of early postings and their three earliest dates, so a
    late-arriving posting can still move the activation date earlier.
    """
    path = f"{output_folder(spark, dest)}/early_activity"
    table = KeyedTable(spark, path, [KEY])

    def build_updates(batch: DataFrame) -> DataFrame:
        partials = _aggregate_early_postings_by_day(
            early_postings(batch, Warehouse(spark, source).stg_accounts)
        )
        if table.exists:
            partials = checkpointed(partials)
            partials = partials.unionByName(table.read(keys=partials))
        sorted_dates = F.sort_array(F.flatten(F.collect_list("dates")))
        return partials.groupBy(KEY).agg(
            F.sum("early_count").alias("early_count"),
            F.slice(sorted_dates, 1, ACTIVE_POSTINGS).alias("dates"),
        )

    postings = stage_transactions(read_stream(spark, source, "bank_trans", pace))
    early_counts = _run_upsert_stream(
        postings, build_updates, table, f"{path}_checkpoint", pace
    )
    active_accounts = early_counts.filter(F.col("early_count") >= ACTIVE_POSTINGS)
    return active_accounts.select(
        KEY, "early_count", F.array_max("dates").alias("activated_date")
    )


def _run_upsert_stream(
    postings: DataFrame,
    build_updates: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    checkpoint_path: str,
    pace: Pace,
) -> DataFrame:
    """Upsert `build_updates(batch)` for each batch and return the table, which may be empty."""
    run_stream(
        postings,
        lambda batch, batch_id: table.upsert(build_updates(batch), batch_id),
        checkpoint_path,
        pace,
    )
    return table.read() if table.exists else build_updates(empty_batch(postings))


def _aggregate_early_postings_by_day(postings: DataFrame) -> DataFrame:
    """Pre-aggregate by account and day, in the stored schema, to bound `collect_list` size."""
    daily = postings.groupBy(KEY, "trans_date").agg(F.count("*").alias("early_count"))
    repeats = F.least("early_count", F.lit(ACTIVE_POSTINGS)).cast("int")
    return daily.select(
        KEY, "early_count", F.array_repeat("trans_date", repeats).alias("dates")
    )
