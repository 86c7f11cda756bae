"""Jobs that update stored tables incrementally instead of rebuilding them.

Run them with the same `dest` each time. They write only missing or changed data.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import snapshots
from uptake.operators.activity import current_features
from uptake.sources.dated_table import DatePartitionedTable
from uptake.sources.tables import LEDGER_FEED, read_table
from uptake.stored_ledger import StoredLedger
from uptake.warehouse import Warehouse
from uptake.workspace import output_folder


def merge_ledger_deliveries(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Upsert new and corrected transactions from delivered files, and return the stored ledger.

    The first run seeds the ledger from `bank_trans`. Each transaction comes from the latest file
    that contains it, recorded in `source_file_id`. Previously merged files are not parsed again.
    """
    ledger = StoredLedger(spark, output_folder(spark, dest))
    ledger.seed(read_table(spark, source, "bank_trans"))
    ledger.merge(read_table(spark, source, "bank_file"))
    return ledger.rows.read().select(
        *LEDGER_FEED.columns, F.col("file_id").alias("source_file_id")
    )


def refresh_transaction_features(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Merge the delivered files, and recompute stored features for the affected accounts only.

    Only transaction changes are tracked. If `bank_account` opening dates change, use a new `dest`.
    """
    accounts = Warehouse(spark, source).stg_accounts
    ledger = StoredLedger(spark, output_folder(spark, dest))
    ledger.seed(read_table(spark, source, "bank_trans"))
    if not ledger.features.exists:
        ledger.refresh_features(accounts)
    ledger.merge(read_table(spark, source, "bank_file"))
    ledger.refresh_features(accounts)
    return current_features(ledger.features.read())


def backfill_feature_snapshots(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    replace: Sequence[str] = (),
) -> DataFrame:
    """Backfill behavioural features, one partition per quarter end, and return all snapshots.

    A completed snapshot is skipped unless its input transactions or account openings have changed
    or `replace` lists its date as `YYYY-MM-DD`.
    """
    warehouse = Warehouse(spark, source)
    table = DatePartitionedTable(
        spark, f"{output_folder(spark, dest)}/feature_snapshots", "snapshot_date"
    )
    calendar = snapshots.snapshot_calendar(
        warehouse.stg_transactions, warehouse.stg_accounts
    )
    digests = table.digests
    forced_dates = {datetime.date.fromisoformat(day) for day in replace}
    pending = {
        day: quarter
        for day, quarter in calendar.items()
        if day in forced_dates or digests.get(day) != quarter.digest
    }
    df = snapshots.feature_snapshots(
        warehouse.stg_transactions, warehouse.stg_accounts, pending
    )
    table.replace(df, {day: quarter.digest for day, quarter in pending.items()})
    return table.read(df.schema).filter(F.col("snapshot_date").isin(list(calendar)))
