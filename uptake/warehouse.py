"""The DAG of sixteen data models between the raw tables and the ML pipeline."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import accounts, activity, funnel, ledger, mart, staging
from uptake.operators.skew import find_hot_keys, is_auto_broadcastable
from uptake.sources.tables import read_table, write_tables
from uptake.workspace import checkpointed

LAYERS = {
    "staging": (
        "stg_accounts",
        "stg_clients",
        "stg_dispositions",
        "stg_transactions",
        "stg_loans",
        "stg_cards",
        "stg_districts",
        "stg_orders",
    ),
    "intermediate": ("account_owner", "account_transactions", "latest_owner_card"),
    "features": ("transaction_features", "account_demographics", "account_products"),
    "mart": ("propensity_mart", "funnel"),
}
STORED_LAYERS = ("features", "mart")


class Warehouse:
    """The data models built on the raw tables, exposed as lazily initialized attributes.

    `source` is the folder of raw tables, or a mapping of table names to DataFrames. Once a model is
    materialized, by `build` or in an earlier run's `built` folder, its attribute and downstream
    models read from the stored table.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Mapping[str, DataFrame],
        built: str | None = None,
    ):
        self._spark = spark
        self._source = source
        if built:
            for layer in STORED_LAYERS:
                for name in LAYERS[layer]:
                    setattr(self, name, read_table(spark, built, name))

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def build(self, dest: str) -> None:
        """Register upstream layers as temp views and write `STORED_LAYERS` to `dest`, in order."""
        self.summarize_ledger()
        for layer, names in LAYERS.items():
            if layer in STORED_LAYERS:
                self.store(names, dest)
            else:
                for name in names:
                    self[name].createOrReplaceTempView(name)

    def summarize_ledger(self) -> None:
        """Eagerly compute the aggregates for features, funnel and hot keys in two ledger scans."""
        lifetime_totals = activity.lifetime_totals(self.stg_transactions)
        hot_keys = self._busy_accounts = activity.find_hot_accounts(lifetime_totals)
        deadlines = funnel.activity_deadlines(self.stg_accounts)
        summary = checkpointed(
            activity.ledger_summary(
                self.stg_transactions, lifetime_totals, deadlines, hot_keys
            )
        )
        as_of = activity.latest_date(summary)
        self.transaction_features = activity.behaviour_features(
            summary, self.stg_accounts, as_of
        )
        self.active_accounts = funnel.filter_active_accounts(summary)
        self._ledger_size = summary.agg(
            F.zeroifnull(F.sum("postings")).alias("row_count")
        )

    def row_count(self, name: str) -> DataFrame:
        """Return a model's `row_count` as one row, without joining the ledger just to count it."""
        if name in ("stg_transactions", "account_transactions"):
            return self._ledger_size
        return self[name].agg(F.count("*").alias("row_count"))

    def store(self, names: tuple[str, ...], dest: str) -> None:
        """Write mutually independent models to `dest`, overwriting existing tables."""
        stored_tables = write_tables(
            self._spark, {name: self[name] for name in names}, dest
        )
        for name, table in stored_tables.items():
            setattr(self, name, table)

    @cached_property
    def stg_accounts(self) -> DataFrame:
        return staging.stage_accounts(self._raw("bank_account"))

    @cached_property
    def stg_clients(self) -> DataFrame:
        return staging.stage_clients(self._raw("bank_client"))

    @cached_property
    def stg_dispositions(self) -> DataFrame:
        return staging.stage_dispositions(self._raw("bank_disp"))

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stage_transactions(self._raw("bank_trans"))

    @cached_property
    def stg_loans(self) -> DataFrame:
        return staging.stage_loans(self._raw("bank_loan"))

    @cached_property
    def stg_cards(self) -> DataFrame:
        return staging.stage_cards(self._raw("bank_card"))

    @cached_property
    def stg_districts(self) -> DataFrame:
        return staging.stage_districts(self._raw("bank_district"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self._raw("bank_order"))

    @cached_property
    def account_owner(self) -> DataFrame:
        return accounts.account_owner(
            self.stg_accounts, self._owners, self.stg_districts
        )

    @cached_property
    def account_transactions(self) -> DataFrame:
        hot_keys = self._busy_accounts
        return ledger.account_transactions(
            self.stg_transactions, self.stg_accounts, hot_keys
        )

    @cached_property
    def latest_owner_card(self) -> DataFrame:
        return accounts.latest_owner_card(self.stg_cards, self.stg_dispositions)

    @cached_property
    def transaction_features(self) -> DataFrame:
        return activity.transaction_features(self.stg_transactions, self.stg_accounts)

    @cached_property
    def account_demographics(self) -> DataFrame:
        return accounts.account_demographics(self.account_owner)

    @cached_property
    def account_products(self) -> DataFrame:
        return accounts.account_products(
            self.stg_accounts, self.latest_owner_card, self.stg_orders
        )

    @cached_property
    def propensity_mart(self) -> DataFrame:
        # `account_demographics` has one row per owner and no client id to use as a tiebreaker.
        first_owners = accounts.account_first_owner(
            self.stg_accounts, self._owners, self.stg_districts
        )
        return mart.propensity_mart(
            self.transaction_features,
            accounts.account_demographics(first_owners),
            self.account_products,
            self.stg_loans,
        )

    @cached_property
    def funnel(self) -> DataFrame:
        return funnel.funnel_counts(self.stage_flags)

    @cached_property
    def stage_flags(self) -> DataFrame:
        return funnel.stage_flags(
            self.stg_accounts, self.active_accounts, self.stg_loans
        )

    @cached_property
    def active_accounts(self) -> DataFrame:
        hot_keys = self._busy_accounts
        return funnel.active_accounts(
            self.stg_transactions, self.stg_accounts, hot=hot_keys
        )

    @cached_property
    def account_regions(self) -> DataFrame:
        return accounts.account_regions(self.stg_accounts, self.stg_districts)

    @cached_property
    def _owners(self) -> DataFrame:
        return accounts.join_owner_clients(self.stg_dispositions, self.stg_clients)

    @cached_property
    def _busy_accounts(self) -> dict | None:
        if is_auto_broadcastable(self.stg_accounts):
            return None
        return find_hot_keys(self.stg_transactions, "account_id")

    @cached_property
    def _ledger_size(self) -> DataFrame:
        return self.stg_transactions.agg(F.count("*").alias("row_count"))

    def _raw(self, name: str) -> DataFrame:
        if isinstance(self._source, Mapping):
            return self._source[name]
        return read_table(self._spark, self._source, name)
