"""Tests that streaming jobs match batch results regardless of ordering, batching and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward_bank
from tests.helpers import assert_matches_sql, stopped_before, write_part
from uptake.definitions import get_definition_sql
from uptake.streaming import accounts, monitoring, postings
from uptake.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
STREAMING_JOBS = [
    postings.stream_ledger_files,
    postings.stream_stage_transactions,
    accounts.stream_transaction_features,
    accounts.stream_active_accounts,
    monitoring.stream_ledger_checks,
]


@pytest.fixture
def source(spark, tmp_path):
    write_part(tmp_path / "raw", "bank_account", awkward_bank.ACCOUNT_ROWS)
    return str(tmp_path / "raw")


def write_input_batch(source, batch_index):
    """Write one of three input batches, with out-of-order dates and duplicates across batches."""
    shuffled_rows = sorted(
        awkward_bank.TRANSACTION_ROWS, key=lambda row: random.Random(row[0]).random()
    )
    write_part(source, "bank_trans", shuffled_rows[batch_index::3], batch_index)
    write_part(
        source, "bank_file", awkward_bank.FILE_ROWS[2 - batch_index :: 3], batch_index
    )


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_batch_replay_after_restart_is_idempotent(spark, source, tmp_path, job):
    dest = tmp_path / "stored"
    write_input_batch(source, 0)
    write_input_batch(source, 1)
    job(spark, source, str(dest), ONE_FILE_PER_BATCH)

    # Simulate a crash after the last batch was written but before its checkpoint commit.
    [commits_dir] = dest.glob("*_checkpoint/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)
    write_input_batch(source, 2)

    result_df = job(spark, source, str(dest), ONE_FILE_PER_BATCH)
    assert_matches_sql(result_df, source, get_definition_sql(job.__name__))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (postings.stream_ledger_files, "ledger"),
        (accounts.stream_transaction_features, "streamed_features"),
        (monitoring.stream_ledger_checks, "ledger_checks"),
    ],
)
def test_restart_recovers_from_mid_batch_failure(spark, source, tmp_path, job, table):
    dest = str(tmp_path / "stored")
    for batch_index in range(3):
        write_input_batch(source, batch_index)
    with stopped_before(f"/{table}/changes/version=1"):
        job(spark, source, dest, ONE_FILE_PER_BATCH)

    result_df = job(spark, source, dest, ONE_FILE_PER_BATCH)
    assert_matches_sql(result_df, source, get_definition_sql(job.__name__))


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_starts_with_empty_source(spark, source, tmp_path, job):
    dest = str(tmp_path / "stored")
    sql = get_definition_sql(job.__name__)
    for table in ("bank_trans", "bank_file"):
        os.mkdir(f"{source}/{table}.parquet")
    empty_df = job(spark, source, dest)
    assert empty_df.collect() == []
    write_input_batch(source, 0)
    result_df = job(spark, source, dest)
    assert empty_df.dtypes == result_df.dtypes
    assert_matches_sql(result_df, source, sql)


def test_late_file_with_old_timestamp_is_not_skipped(spark, source, tmp_path):
    job = accounts.stream_active_accounts
    dest = str(tmp_path / "stored")
    write_input_batch(source, 0)
    job(spark, source, dest)
    for batch_index in (1, 2):
        write_input_batch(source, batch_index)
        os.utime(
            f"{source}/bank_trans.parquet/part-{batch_index}.parquet", (10**9, 10**9)
        )
    assert_matches_sql(
        job(spark, source, dest), source, get_definition_sql(job.__name__)
    )


def test_interval_trigger_processes_new_files_until_stopped(spark, source, tmp_path):
    job = accounts.stream_active_accounts
    trigger = Pace(interval="200 milliseconds")
    write_input_batch(source, 0)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, source, str(tmp_path / "stored"), trigger)
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            # Files must appear atomically, so write them elsewhere and hard-link them in.
            for batch_index in (1, 2):
                write_input_batch(tmp_path, batch_index)
                relative_path = f"bank_trans.parquet/part-{batch_index}.parquet"
                os.link(tmp_path / relative_path, f"{source}/{relative_path}")
            # Wait twice: the first call may return on a listing started before the files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), source, get_definition_sql(job.__name__))


def test_stream_stores_state_on_disk_and_restores_session(spark, source, tmp_path):
    write_input_batch(source, 0)
    original_conf = spark.conf.getAll
    postings.stream_stage_transactions(spark, source, str(tmp_path / "stored"))
    assert list((tmp_path / "stored").glob("*_checkpoint/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf and not spark.streams.active
