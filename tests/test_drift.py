"""Tests for feature drift between two data marts."""

import math
from bisect import bisect_left
from collections import Counter

from tests.helpers import assert_same_rows, create_df, get_physical_plan, run_sql
from uptake.definitions import get_definition_sql
from uptake.features import FEATURES, NUMERIC_FEATURES
from uptake.operators.drift import feature_drift
from uptake.plans import rescoring
from uptake.sources.tables import LEDGER_FEED, read_raw_tables
from uptake.warehouse import Warehouse

SCHEMA = "same double, risen double, card string"


def compute_drift(spark, baseline_rows, current_rows):
    marts = create_df(spark, SCHEMA, *baseline_rows), create_df(
        spark, SCHEMA, *current_rows
    )
    return feature_drift(*marts, numbers=["same", "risen"], categories=["card"], bins=2)


def test_drift_matches_hand_computed_values(spark):
    baseline_rows = [
        (1.0, 1.0, "a"),
        (2.0, 2.0, "a"),
        (3.0, 3.0, "a"),
        (None, 4.0, None),
    ]
    current_rows = [
        (1.0, 2.0, "a"),
        (2.0, 2.5, "a"),
        (3.0, 9.0, "a"),
        (None, 9.0, "new"),
    ]
    assert_same_rows(
        compute_drift(spark, baseline_rows, current_rows),
        [
            ("same", 0.0, 0.25, 0.25, "stable"),
            ("risen", 0.25 * math.log(3), 0.0, 0.0, "shifted"),
            ("card", 0.25 * math.log(2), 0.25, 0.0, "watch"),
        ],
    )


def test_empty_baseline_returns_null_drift_status(spark):
    drift_df = compute_drift(spark, [], [(1.0, None, "a")])
    null_rates = {"same": 0.0, "risen": 1.0, "card": 0.0}
    assert_same_rows(
        drift_df,
        [(name, None, None, null_rate, None) for name, null_rate in null_rates.items()],
    )


def test_large_marts_avoid_per_pivot_counts_and_single_partition_sort(
    spark, monkeypatch
):
    num_rows, plans = 60_000, []
    baseline_df = spark.range(num_rows).selectExpr(
        "double(id) AS risen", "id % 7 AS tied"
    )
    current_df = baseline_df.selectExpr(f"risen + {num_rows // 20} AS risen", "tied")
    original_collect = type(baseline_df).collect
    monkeypatch.setattr(
        type(baseline_df),
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    drift_df = feature_drift(
        baseline_df, current_df, numbers=["risen", "tied"], categories=[]
    )

    assert not any("count_if" in plan for plan in plans)
    collect_list_plans = [plan for plan in plans if "collect_list" in plan]
    assert collect_list_plans and not any(
        "SinglePartition" in plan for plan in collect_list_plans
    )
    expected = [("risen", 0.05 * math.log(3)), ("tied", 0.0)]
    assert_same_rows(drift_df.select("feature", "stability_index"), expected)


def test_sample_drift_matches_reference_psi(spark, sample):
    baseline_mart = run_sql(sample, get_definition_sql("propensity_mart"))
    ledger = run_sql(sample, get_definition_sql("merge_ledger_deliveries"))
    tables = read_raw_tables(spark, sample) | {
        LEDGER_FEED.table: spark.createDataFrame(ledger)
    }
    current_mart = Warehouse(spark, tables).propensity_mart.toArrow()

    def compute_psi(feature):
        columns = [mart[feature].to_pylist() for mart in (baseline_mart, current_mart)]
        if feature in NUMERIC_FEATURES:
            non_null = sorted(value for value in columns[0] if value is not None)
            bin_edges = [
                round(non_null[math.ceil(len(non_null) * k / 10) - 1], 7)
                for k in range(1, 10)
            ]
            columns = [
                [
                    v if v is None else bisect_left(bin_edges, round(v, 7))
                    for v in column
                ]
                for column in columns
            ]
        baseline_counts, current_counts = map(Counter, columns)
        proportions = [
            [
                max(counts[key], 0.5) / counts.total()
                for counts in (baseline_counts, current_counts)
            ]
            for key in baseline_counts | current_counts
        ]
        return sum((q - p) * math.log(q / p) for p, q in proportions)

    drift_df = rescoring.feature_drift(spark, sample).select(
        "feature", "stability_index"
    )
    assert_same_rows(
        drift_df, [(feature, compute_psi(feature)) for feature in FEATURES]
    )
