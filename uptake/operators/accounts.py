"""Non-transactional account attributes: owner, district, cards and standing orders.

The inputs are staged tables. Tables with many rows per account are aggregated before joining.
Joins on client or district salt their hot keys, since either can have a large number of accounts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.features import DISTRICT_FEATURES
from uptake.functions.numbers import cents, mean_money
from uptake.operators.reshape import last_per_key
from uptake.operators.skew import salted_join, left_join_lookup

# The roles that a client can have on an account.
OWNER = "OWNER"
ROLES = (OWNER, "DISPONENT")

_OWNER_COLUMNS = ("client_id", "gender", "client_age")


def join_owner_clients(dispositions: DataFrame, clients: DataFrame) -> DataFrame:
    """Join owner dispositions to clients, leaving all client columns null when unmatched."""
    owner_links = dispositions.filter(F.col("disp_type") == OWNER).select(
        "account_id", F.col("client_id").alias("owner_id")
    )
    client_lookup = clients.select(
        F.col("client_id").alias("owner_id"), *_OWNER_COLUMNS
    )
    return salted_join(
        owner_links, client_lookup, "owner_id", spread_by="account_id"
    ).drop("owner_id")


def account_owner(
    accounts: DataFrame, owners: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return one row per account and owner, with the statistics of the branch's district.

    An account without an owner keeps one row.
    """
    # A skewed account with many owners can be salted in an inner join, but not in a left join.
    with_owner = salted_join(
        owners, accounts, "account_id", spread_by="client_id", how="inner"
    )
    with_owner = with_owner.select(*accounts.columns, *_OWNER_COLUMNS)
    without_owner = accounts.join(
        owners.select("account_id").distinct(), "account_id", "left_anti"
    )
    return _join_district(
        with_owner.unionByName(without_owner, allowMissingColumns=True), districts
    )


def account_first_owner(
    accounts: DataFrame, owners: DataFrame, districts: DataFrame
) -> DataFrame:
    """Like `account_owner`, but return one row per account, using the lowest non-null client id."""
    first_owner = F.min_by(F.struct(*_OWNER_COLUMNS), "client_id").alias("first")
    first_owners = (
        owners.groupBy("account_id").agg(first_owner).select("account_id", "first.*")
    )
    return _join_district(accounts.join(first_owners, "account_id", "left"), districts)


def account_demographics(account_owners: DataFrame) -> DataFrame:
    """Select the owner and district features from the output of `account_owner`."""
    return account_owners.select(
        "account_id",
        "gender",
        "client_age",
        "statement_frequency",
        *DISTRICT_FEATURES,
        "opened_date",
    )


def account_regions(accounts: DataFrame, districts: DataFrame) -> DataFrame:
    """Add each account's branch region, which is null for an unknown district."""
    return left_join_lookup(
        accounts, districts.select("district_id", "region"), "district_id", "account_id"
    )


def latest_owner_card(cards: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Return each account's most recently issued owner card, breaking ties by highest card id."""
    order_by = ["issued_date", "card_id"]
    owners = dispositions.filter(F.col("disp_type") == OWNER).select(
        "disp_id", "account_id"
    )
    owner_cards = (
        last_per_key(cards, ["disp_id"], order_by)
        .join(owners, "disp_id")
        .drop("disp_id")
    )
    return last_per_key(owner_cards, ["account_id"], order_by).select(
        "account_id", "card_type", "issued_date", F.lit(True).alias("has_card")
    )


def standing_order_stats(orders: DataFrame) -> DataFrame:
    """Compute the count and mean amount of each account's standing orders."""
    mean_amount = mean_money(
        F.sum(cents(F.col("order_amount"))), F.count("order_amount")
    )
    return orders.groupBy("account_id").agg(
        F.count("*").alias("standing_order_count"),
        mean_amount.alias("avg_standing_order_amount"),
    )


def account_products(
    accounts: DataFrame, latest_cards: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build card and standing-order features for every account, filling nulls with defaults."""
    order_count = F.zeroifnull("standing_order_count")
    return (
        accounts.join(latest_cards, "account_id", "left")
        .join(standing_order_stats(orders), "account_id", "left")
        .select(
            "account_id",
            F.col("has_card").isNotNull().alias("has_card"),
            F.coalesce("card_type", F.lit("none")).alias("card_type"),
            (order_count > 0).alias("has_standing_order"),
            order_count.alias("standing_order_count"),
            F.zeroifnull("avg_standing_order_amount").alias(
                "avg_standing_order_amount"
            ),
        )
    )


def _join_district(df: DataFrame, districts: DataFrame) -> DataFrame:
    features = [
        F.col(name.removeprefix("district_")).alias(name) for name in DISTRICT_FEATURES
    ]
    return left_join_lookup(
        df, districts.select("district_id", *features), "district_id", "account_id"
    )
