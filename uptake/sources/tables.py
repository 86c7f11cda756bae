"""Parquet table readers and writers, and the declared schemas of the input tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from uptake.session import run_concurrently
from uptake.sources.filesystem import require_complete_write
from uptake.sources.replacing import current_path, replacing

SCHEMAS = {
    "bank_account": "account_id bigint, district_id bigint, frequency string, date bigint",
    "bank_client": "client_id bigint, birth_number bigint, district_id bigint",
    "bank_disp": "disp_id bigint, client_id bigint, account_id bigint, type string",
    "bank_trans": (
        "trans_id bigint, account_id bigint, date bigint, type string, operation string, "
        "amount double, balance double, k_symbol string, bank string, account bigint"
    ),
    "bank_loan": (
        "loan_id bigint, account_id bigint, date bigint, amount double, duration bigint, "
        "payments double, status string"
    ),
    "bank_card": "card_id bigint, disp_id bigint, type string, issued string",
    "bank_district": "a1 bigint, "
    + ", ".join(f"a{number} string" for number in range(2, 17)),
    "bank_order": (
        "order_id bigint, account_id bigint, bank_to string, account_to bigint, amount double, "
        "k_symbol string"
    ),
    "bank_file": "file_id bigint, file_name string, body string",
    "past_campaign": (
        "account_id bigint, lr_score double, gbt_score double, attributions array<double>, "
        "accepted int"
    ),
    "tree_node": (
        "node_id bigint, tree_no int, node_no int, kind string, feature string, threshold double, "
        "categories array<string>, cover bigint, leaf_value double"
    ),
}


class Feed(NamedTuple):
    """A file feed delivered by the bank, and the raw table it is loaded into."""

    name: str
    file_name: str
    table: str

    @property
    def columns(self) -> dict[str, str]:
        """The table's column names and types, in order."""
        return column_types(SCHEMAS[self.table])

    @property
    def key(self) -> str:
        """The upsert key, which is the table's first column."""
        return next(iter(self.columns))


LEDGER_FEED = Feed("trans", "trans.csv", "bank_trans")
FEEDS = (
    Feed("account", "account.csv", "bank_account"),
    Feed("client", "client.csv", "bank_client"),
    Feed("disp", "disp.csv", "bank_disp"),
    LEDGER_FEED,
    Feed("loan", "loan.csv", "bank_loan"),
    Feed("card", "card.csv", "bank_card"),
    Feed("district", "district.csv", "bank_district"),
    Feed("order_", "order.csv", "bank_order"),
)


def column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema such as `id bigint, name string` into an ordered name-to-type mapping."""
    return dict(column.split() for column in schema.split(", "))


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in `folder`: a single file or a folder of part files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one."""
    path = current_path(spark, table_path(folder, name))
    require_complete_write(spark, path)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the eight raw tables."""
    return {feed.table: read_table(spark, folder, feed.table) for feed in FEEDS}


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` as a table and read it back. An existing table is replaced only on success."""
    return write_tables(df.sparkSession, {name: df}, folder)[name]


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently in one all-or-nothing commit, and read them back."""
    with replacing(spark, folder) as staging_path:
        run_concurrently(
            spark,
            lambda n: tables[n].write.parquet(table_path(staging_path, n)),
            tables,
        )
    return {
        name: spark.read.schema(df.schema).parquet(table_path(folder, name))
        for name, df in tables.items()
    }
