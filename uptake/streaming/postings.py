"""Streaming jobs that maintain one row per posting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators.ledger import POSTING_COLUMNS, account_transactions
from uptake.operators.reshape import constant_rows
from uptake.operators.staging import stage_transactions
from uptake.sources import filesystem
from uptake.sources.tables import LEDGER_FEED, SCHEMAS
from uptake.stored_ledger import StoredLedger
from uptake.streaming.copies import run_stream_with_duplicate_counts
from uptake.streaming.runner import Pace, empty_batch, read_stream, run_stream
from uptake.warehouse import Warehouse
from uptake.workspace import output_folder


def stream_ledger_files(
    spark: SparkSession, source: str, dest: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest ledger files as they arrive, keeping the latest delivered version of each posting.

    Only a strictly newer delivery overwrites a row, so late files and replayed batches are safe.
    """
    dest = output_folder(spark, dest)
    ledger = StoredLedger(spark, dest)
    files = read_stream(spark, source, "bank_file", pace)
    run_stream(
        files, lambda batch, _: ledger.merge(batch), f"{dest}/ledger_checkpoint", pace
    )
    if not ledger.rows.exists:
        return constant_rows(spark, [], f"{SCHEMAS[LEDGER_FEED.table]}, file_id bigint")
    return ledger.rows.read().select(*LEDGER_FEED.columns, "file_id")


def stream_stage_transactions(
    spark: SparkSession, source: str, dest: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate and stage postings as they arrive, adding their account's opening date.

    Duplicates can arrive arbitrarily late, so the streaming state retains every `trans_id`.
    """
    path = f"{output_folder(spark, dest)}/staged_transactions"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_postings = batch.filter(F.col("earlier_copies") == 0)
        staged = account_transactions(
            new_postings, Warehouse(spark, source).stg_accounts
        )
        # A replayed batch overwrites its own partition, so the write is idempotent.
        staged.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    postings = stage_transactions(read_stream(spark, source, "bank_trans", pace))
    run_stream_with_duplicate_counts(
        postings.select(*POSTING_COLUMNS), write_batch, f"{path}_checkpoint", pace
    )
    if not filesystem.exists(spark, path):
        return account_transactions(
            empty_batch(postings), Warehouse(spark, source).stg_accounts
        )
    return spark.read.parquet(path).drop("batch")
