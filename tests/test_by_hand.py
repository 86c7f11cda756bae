"""Tests for reports on the edge-case bank dataset against hand-computed values.

The eligible campaign rows belong to accounts 1 to 6 and 77. Ranked by tree model score, they are
4, 3, 2, 6, 77, 1, 5. Accounts 4, 3, 6 and 5 accepted the offer.
"""

from datetime import date

from tests.helpers import assert_same_rows, create_df
from uptake.operators import reports
from uptake.operators import targeting as audiences
from uptake.plans import evaluation, funnel, modelling
from uptake.sources.exports import SCORES
from uptake.warehouse import Warehouse

SCORED_ROWS = [
    (1, 0.9, "High", "gender", 0.5, "has_card", -0.25, "card_type", 0.0),
    (2, 0.7, "High", "has_card", 0.75, "gender", 0.25, None, None),
    (3, 0.9, "High", None, None, None, None, None, None),
    (5, 0.4099, "Medium", None, None, None, None, None, None),
    (4, 0.2, "Low", "gender", -1.0, None, None, None, None),
]


def test_features_before_first_loan(spark, awkward):
    columns = ["cutoff_date", "total_transaction_count", "total_debit_amount"]
    columns += ["days_since_last_transaction", "transaction_trend"]
    features_df = modelling.features_before_loan(spark, awkward).filter(
        "account_id <= 3"
    )
    assert_same_rows(
        features_df.select("account_id", *columns),
        [(1, date(1993, 10, 2), 6, 700.0, 1, None), (3, None, 3, 200.0, 273, None)],
    )


def test_trend_windows(spark, awkward):
    assert_same_rows(
        modelling.trend_windows(spark, awkward)
        .filter("trans_id IN (1, 9, 22)")
        .drop("trans_date"),
        [
            (1, 1, date(1993, 12, 31), 400.0, 200.0, 2.0),
            (9, 2, date(1993, 2, 1), 300.0, None, None),
            (22, None, None, None, None, None),
        ],
    )


def test_funnel_by_cohort(spark, awkward):
    cohorts_df = funnel.funnel_by_cohort(spark, awkward).filter("region IS NOT NULL")
    expected = [
        ("north", 1993, 3, 2, 1, 2, 1, 1.0),
        ("south", 1993, 1, 0, 0, 1, 0, None),
    ]
    assert_same_rows(cohorts_df, expected)


def test_metrics_by_region(spark, awkward):
    assert_same_rows(
        evaluation.metrics_by_region(spark, awkward),
        [
            ("north", 3, 2, 0.5, (1 + 2 / 3) / 2, (2 - 1.10001) / 3),
            ("south", 1, 0, None, None, 0.7),
            (None, 3, 2, 1.0, 1.0, 0.09),
        ],
    )


def test_calibration_curve(spark, awkward):
    assert_same_rows(
        evaluation.calibration_curve(spark, awkward)
        .filter("model = 'gbt'")
        .drop("model"),
        [
            (1, 1, 0.0, 1.0),
            (5, 1, 0.4, 0.0),
            (6, 1, 0.57, 0.0),
            (8, 3, 2.10001 / 3, 2 / 3),
        ]
        + [(10, 1, 1.0, 1.0)],
    )


def test_approx_ranking_metrics_are_exact_on_small_input(spark, awkward):
    metrics_df = evaluation.ranking_metrics_approx(spark, awkward).filter(
        "model = 'gbt'"
    )
    assert_same_rows(metrics_df, [("gbt", 4, 3, 8.5 / 12, (1 + 1 + 3 / 4 + 4 / 7) / 4)])


def test_campaign_gains(spark, awkward):
    assert_same_rows(
        evaluation.campaign_gains(spark, awkward).filter(
            "top_percent IN (10, 40, 50, 100)"
        ),
        [
            (10, 1, 1.0, 1, 0.25, 7 / 4),
            (40, 3, 0.7, 2, 0.5, 7 / 6),
            (50, 4, 0.7, 3, 0.75, 21 / 16),
            (100, 7, 0.0, 4, 1.0, 1.0),
        ],
    )


def test_audience_sizes(spark):
    rows = audiences.audience_sizes(
        create_df(spark, SCORES.schema, *SCORED_ROWS)
    ).collect()
    audience_sizes = {(row.segments, row.min_percent): row.audience for row in rows}
    assert len(rows) == 7 * 101 and {row.total_accounts for row in rows} == {5}
    for percent, expected in {0: 4, 40: 4, 41: 3, 70: 3, 71: 2, 91: 0}.items():
        assert audience_sizes["High+Medium", percent] == expected


def test_top_targets_per_district(spark, awkward):
    warehouse = Warehouse(spark, awkward)
    scores_df = create_df(spark, SCORES.schema, *SCORED_ROWS)
    assert_same_rows(
        audiences.top_targets_per_district(
            scores_df, warehouse.stg_accounts, warehouse.stg_districts, 2
        ),
        [(1, "Hill", 1, 1, 0.9, "High"), (1, "Hill", 2, 3, 0.9, "High")]
        + [(2, "Dale", 1, 2, 0.7, "High")],
    )


def test_segment_profile(spark, awkward):
    mart_df = Warehouse(spark, awkward).propensity_mart
    assert_same_rows(
        reports.segment_profile(create_df(spark, SCORES.schema, *SCORED_ROWS), mart_df),
        [
            ("High", 2, 0.8, 23.0, (1237.5 + 500) / 2, (8 / 11 + 2) / 2, 1.0, 1.0),
            ("Low", 1, 0.2, None, 50.0, None, 1.0, 0.0),
        ],
    )


def test_driver_mix(spark):
    assert_same_rows(
        reports.driver_mix_by_segment(create_df(spark, SCORES.schema, *SCORED_ROWS)),
        [
            ("High", "gender", 2, 1, 2, 0, 0.375),
            ("High", "has_card", 2, 1, 1, 1, 0.5),
            ("High", "card_type", 1, 0, 0, 0, 0.0),
            ("Low", "gender", 1, 1, 0, 1, 1.0),
        ],
    )
