"""A ledger built by merging delivered files, with an incrementally refreshed feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators.activity import (
    daily_activity,
    persistent_features,
    ledger_summary,
    lifetime_totals,
    summarize,
)
from uptake.operators.ledger import deduplicate_postings
from uptake.operators.reshape import semi_join_keys, anti_join_keys
from uptake.operators.skew import MAX_BROADCAST_IDS
from uptake.operators.staging import stage_transactions
from uptake.sources.keyed_table import KeyedTable
from uptake.sources.tables import LEDGER_FEED
from uptake.stored_feed import StoredFeed
from uptake.workspace import checkpointed


class StoredLedger(StoredFeed):
    """The stored feed of postings, with one row per `trans_id`.

    `features` has one row per account; its version is the `rows` version it was computed from.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, LEDGER_FEED, "ledger")
        self.features = KeyedTable(spark, f"{folder}/ledger_features", ["account_id"])

    def seed(self, raw_df: DataFrame) -> None:
        """Initialize the ledger from deduplicated raw postings, unless it already exists."""
        if not self.rows.exists:
            super().seed(deduplicate_postings(raw_df).drop("copies"))

    def refresh_features(
        self, accounts: DataFrame, broadcast_limit: int = MAX_BROADCAST_IDS
    ) -> None:
        """Recompute features for accounts whose postings have changed since the last refresh.

        A correction can invalidate a minimum or a latest date, so these accounts' postings are
        reread. For up to `broadcast_limit` accounts, a broadcast semi join filters the postings
        before any shuffle.
        """
        last_version = self.features.version
        current_version = self.rows.version
        if last_version == current_version:
            return
        transactions = stage_transactions(self.rows.read(current_version))
        if last_version < 0:
            summary = ledger_summary(transactions, lifetime_totals(transactions))
            self.features.upsert(
                persistent_features(summary, accounts), current_version
            )
            return

        affected_ids = checkpointed(
            self._affected_accounts(last_version, current_version)
        )
        if affected_ids.count() <= broadcast_limit:
            daily_totals = daily_activity(
                semi_join_keys(transactions, F.broadcast(affected_ids))
            )
        else:
            daily_totals = semi_join_keys(daily_activity(transactions), affected_ids)
        updated_features = checkpointed(
            persistent_features(summarize(daily_totals), accounts)
        )
        removed_ids = anti_join_keys(
            affected_ids, updated_features.select("account_id")
        )
        self.features.upsert(updated_features, current_version, removed=removed_ids)

    def _affected_accounts(self, from_version: int, to_version: int) -> DataFrame:
        """Return the old and new account ids of postings that changed between two versions."""
        changed = self.rows.changes(from_version, to_version)
        previous = self.rows.read(from_version, keys=changed)
        return (
            changed.select("account_id").union(previous.select("account_id")).distinct()
        )
