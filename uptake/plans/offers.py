"""Weekly job that merges deliveries, rescores accounts and exports changes for the offer tool."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import offers
from uptake.operators.scoring_model import ScoringModel
from uptake.plans.rescoring import publish_supplied_model
from uptake.session import run_concurrently
from uptake.sources import exports, filesystem
from uptake.sources.models import read_model
from uptake.sources.replacing import replacing
from uptake.sources.tables import FEEDS, LEDGER_FEED, Feed, read_table, write_table
from uptake.stored_feed import StoredFeed
from uptake.stored_ledger import StoredLedger
from uptake.warehouse import Warehouse
from uptake.workspace import checkpointed, output_folder

_INPUTS = "_INPUTS"


def update_offer_list(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    deliveries: str | None = None,
    tables: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Merge deliveries into all eight tables, rescore, and export the offer list and its changes.

    The first run seeds `tables` from the raw tables in `source` and saves a baseline offer list.
    Each run merges new files from the `bank_file` table in `deliveries` and returns the accounts
    added, removed or retained since the previous cycle. Runs are idempotent: without new files or
    a different `model` they report the same changes, so an interrupted run is safe to retry.

    `deliveries` defaults to `source`, `tables` to a folder in `dest`, and `model` to the output of
    `publish_supplied_model`.
    """
    dest = output_folder(spark, dest)
    tables = tables or f"{dest}/tables"
    feeds = [_stored_feed(spark, f"{tables}/{feed.table}", feed) for feed in FEEDS]
    cycles = _Cycles(spark, f"{tables}/cycles", feeds)
    scorer = read_model(spark, model) if model else None

    if cycles.latest < 0:
        run_concurrently(
            spark, lambda f: f.seed(read_table(spark, source, f.feed.table)), feeds
        )
        initial_warehouse = cycles.build_mart(Warehouse(spark, source))
        mart = initial_warehouse.propensity_mart
        scorer = scorer or read_model(
            spark, publish_supplied_model(spark, source, dest, mart)
        )
        cycles.add(initial_warehouse, scorer, "start")
    scorer = scorer or read_model(spark, publish_supplied_model(spark, source, dest))
    files = read_table(spark, deliveries or source, "bank_file")
    run_concurrently(spark, lambda stored_feed: stored_feed.merge(files), feeds)
    cycles.add_if_inputs_changed(scorer)

    previous_df = cycles.standings(cycles.latest - 1)
    current_df = cycles.standings(cycles.latest)
    changes = checkpointed(offers.list_changes(previous_df, current_df))
    with replacing(spark, dest) as staging_dir:
        exports.OFFERS.write(
            current_df.dropna(subset="target_rank").orderBy("target_rank"), staging_dir
        )
        exports.OFFER_CHANGES.write(changes, staging_dir)
    return changes


def _stored_feed(spark: SparkSession, folder: str, feed: Feed) -> StoredFeed:
    return (
        StoredLedger(spark, folder)
        if feed == LEDGER_FEED
        else StoredFeed(spark, folder, feed)
    )


class _Cycles:
    """Per-cycle snapshots of the mart and standings, each committed by an `_INPUTS` marker file."""

    def __init__(self, spark: SparkSession, folder: str, feeds: list[StoredFeed]):
        self._spark = spark
        self._folder = folder
        self._feeds = feeds

    @property
    def latest(self) -> int:
        cycle_ids = filesystem.list_folders_with_marker(
            self._spark, self._folder, _INPUTS
        )
        return max(map(int, cycle_ids), default=-1)

    def standings(self, cycle_id: int) -> DataFrame:
        return read_table(self._spark, f"{self._folder}/{cycle_id}", "standings")

    def add_if_inputs_changed(self, scorer: ScoringModel) -> None:
        feed_versions = [
            stored_feed.merged_files.version for stored_feed in self._feeds
        ]
        model_repr = repr((scorer.medians, scorer.trees.nodes, scorer.calibration))
        fingerprint = f"files {feed_versions}, model {hashlib.sha256(model_repr.encode()).hexdigest()}"
        if (
            filesystem.read_text(self._spark, f"{self._folder}/{self.latest}/{_INPUTS}")
            != fingerprint
        ):
            tables = {
                stored_feed.feed.table: stored_feed.read()
                for stored_feed in self._feeds
            }
            self.add(
                self.build_mart(Warehouse(self._spark, tables)), scorer, fingerprint
            )

    def build_mart(self, models: Warehouse) -> Warehouse:
        models.summarize_ledger()
        models.store(("propensity_mart",), f"{self._folder}/{self.latest + 1}")
        return models

    def add(self, models: Warehouse, scorer: ScoringModel, fingerprint: str) -> None:
        folder = f"{self._folder}/{self.latest + 1}"
        standings = offers.standings(models.propensity_mart, models.stage_flags, scorer)
        write_table(standings, folder, "standings")
        filesystem.write_text(self._spark, f"{folder}/{_INPUTS}", fingerprint)
