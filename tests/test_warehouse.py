"""Tests for warehouse models against hand-computed values, and for warehouse persistence."""

import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, list_outputs
from uptake.operators import activity
from uptake.plans import funnel, modelling
from uptake.sources.tables import read_table
from uptake.warehouse import Warehouse

TRANSACTION_SCHEMA = "account_id bigint, trans_date date, trans_type string, amount double, balance double"


@pytest.fixture(scope="module")
def models(spark, awkward):
    return Warehouse(spark, awkward)


@pytest.fixture(scope="module")
def busy_ledger(spark):
    """Generate several transactions a day for two years, with a large, low-variance balance."""
    rng = random.Random(1)
    rows = [
        (
            1,
            date(1993, 1, 1) + timedelta(rng.randrange(730)),
            rng.choice(["PRIJEM", "VYDAJ"]),
            rng.randrange(10**7) / 100,
            (10**11 + rng.randrange(100)) / 100,
        )
        for _ in range(3000)
    ]
    return create_df(spark, TRANSACTION_SCHEMA, *rows)


def test_transaction_features_match_expected_values(models):
    volatility = statistics.stdev([1000, 800, 700, 1600, 1500, 1200, 1700, 1400])
    assert_same_rows(
        models.transaction_features.filter("account_id <= 6"),
        [
            (1, 8, 364, 8 / 11, 425, 2400, 1000, 2.4, 1237.5, volatility, 700, 0, 2),
            (2, 2, 1, 2, 300, 600, 0, None, 500, 20_000**0.5, 400, 333, None),
            (3, 3, 2, None, 200, 100, 200, 0.5, -100, 200, -300, 303, None),
            (4, 1, 0, None, 50, 50, 0, None, 50, None, 50, 30, None),
            (6, 2, None, None, None, None, 0, None, None, None, None, None, None),
        ],
    )


def test_mart_has_one_row_per_account_with_transactions_and_no_bad_loan(models):
    columns = [
        "account_id",
        "gender",
        "client_age",
        "card_type",
        "adopted_credit_product",
    ]
    assert_same_rows(
        models.propensity_mart.select(columns),
        [
            (1, "F", 23, "gold", 1),
            (2, "M", None, "none", 1),
            (4, None, None, "GOLD", 0),
            (6, None, None, "none", 0),
            (7, "M", 93, "none", 0),
            (8, None, None, "none", 0),
            (77, None, None, None, 0),
        ],
    )


def test_funnel_matches_expected_counts(spark, awkward, tmp_path):
    for _ in range(2):
        assert_same_rows(
            funnel.export_funnel(spark, awkward, str(tmp_path)), [(8, 3, 2, 3)]
        )
    [part_file] = (tmp_path / "funnel.csv").glob("part-*")
    assert part_file.read_text().split() == [
        "accounts_opened,active_accounts,eligible_accounts,adopted_accounts",
        "8,3,2,3",
    ]
    assert_same_rows(funnel.nested_funnel(spark, awkward), [(8, 3, 2, 1)])


def test_volatility_is_numerically_stable_for_large_balances(models, busy_ledger):
    expected = (
        statistics.stdev(round(row.balance * 100) for row in busy_ledger.collect())
        / 100
    )
    features = activity.transaction_features(busy_ledger, models.stg_accounts).first()
    assert features.balance_volatility == pytest.approx(expected, rel=1e-12)


def test_features_are_independent_of_partitioning(models, busy_ledger):
    first, second = (
        activity.transaction_features(df, models.stg_accounts).first()
        for df in (busy_ledger.coalesce(1), busy_ledger.repartition(7, "amount"))
    )
    assert first == second


def test_compaction_bounds_rows_per_account_and_preserves_summary(busy_ledger):
    daily_df = activity.daily_activity(
        busy_ledger.withColumn("balance", F.col("amount"))
    )
    compacted_df = activity.compact_old_activity(daily_df)
    assert compacted_df.count() <= 182 < daily_df.count()
    assert_same_rows(activity.summarize(compacted_df), activity.summarize(daily_df))


def test_rebuild_recovers_from_interrupted_build(spark, awkward, tmp_path):
    dest = str(tmp_path)
    counts = modelling.build_warehouse(spark, awkward, dest).collect()
    mart = read_table(spark, dest, "propensity_mart").collect()
    # Simulate a truncated part file left by an interrupted write.
    (tmp_path / "propensity_mart.parquet" / "part-99999.parquet").write_bytes(b"PAR1")

    assert_same_rows(modelling.build_warehouse(spark, awkward, dest), counts)
    assert_same_rows(Warehouse(spark, awkward, built=dest).propensity_mart, mart)
    assert len(list_outputs(tmp_path)) == 5
    for model in counts:
        if not model.is_stored:
            assert (
                spark.sql(f"SELECT * FROM {model.model_name}").count()
                == model.row_count
            )
