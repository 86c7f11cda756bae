"""Tests for exact and approximate ranking metrics, calibration and release gates."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, create_df, run_sql
from uptake.operators import evaluation, targeting
from uptake.operators.calibration import fit_platt
from uptake.plans import evaluation as jobs
from uptake.plans.targeting import score_cutoffs_approx

SCORE_SCHEMA = "lr_score double, gbt_score double, accepted int"


def fit_reference_platt(scores, labels):
    labels = np.asarray(labels)
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    return brute_force.fit_logistic_regression(np.asarray(scores), targets)


def test_average_precision_is_not_interpolated_and_ties_get_half_credit(spark):
    df = create_df(
        spark, SCORE_SCHEMA, (0.1, 0.5, 0), (0.4, 0.5, 0), (0.35, 0.5, 1), (0.8, 0.5, 1)
    )
    metrics_df = evaluation.model_metrics(df, "accepted").select(
        "model", "auc_roc", "pr_auc"
    )
    assert_same_rows(metrics_df, [("lr", 0.75, 5 / 6), ("gbt", 0.5, 0.5)])


@pytest.mark.parametrize("rows", [[], [(0.2, 0.3, 0)], [(0.2, 0.3, 1)]])
@pytest.mark.parametrize(
    "measure", [evaluation.model_metrics, evaluation.estimate_model_metrics]
)
def test_metrics_are_null_without_both_classes(spark, measure, rows):
    metrics_df = measure(create_df(spark, SCORE_SCHEMA, *rows), "accepted").select(
        "model", "auc_roc", "pr_auc"
    )
    assert_same_rows(metrics_df, [("lr", None, None), ("gbt", None, None)])


def test_approx_metrics_are_accurate_for_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(6)
    signal = rng.random(100_000)
    scores_pdf = pd.DataFrame(
        {
            "lr_score": 0.5 + signal * 1e-9,
            "gbt_score": np.where(rng.random(signal.size) < 0.35, 0.9, signal),
            "accepted": (rng.random(signal.size) < signal**4).astype(int),
        }
    )
    exact_metrics, approx_metrics = (
        metrics_fn(spark.createDataFrame(scores_pdf), "accepted")
        .orderBy("model")
        .collect()
        for metrics_fn in (evaluation.model_metrics, evaluation.estimate_model_metrics)
    )
    for expected, actual in zip(exact_metrics, approx_metrics, strict=True):
        assert (actual.positives, actual.negatives) == (
            expected.positives,
            expected.negatives,
        )
        assert actual.auc_roc == pytest.approx(expected.auc_roc, abs=0.0005)
        assert actual.pr_auc == pytest.approx(expected.pr_auc, abs=0.005)


def test_approx_cutoffs_are_within_rank_error_tolerance(spark, empty):
    rng = np.random.default_rng(7)
    scores = np.where(rng.random(100_000) < 0.35, 0.25, rng.random(100_000) ** 3)
    df = spark.createDataFrame(pd.DataFrame({"score": scores}))
    cutoffs = targeting.estimate_cutoffs(df, "score").collect()

    assert [row.top_percent for row in cutoffs] == list(range(1, 100))
    assert np.all(np.diff([row.min_score for row in cutoffs]) <= 0)
    for percent, cutoff, total in cutoffs:
        target_count = total * percent / 100
        tolerance = total / 1000
        assert (
            (scores > cutoff).sum() - tolerance
            <= target_count
            <= (scores >= cutoff).sum() + tolerance
        )
    assert score_cutoffs_approx(spark, empty).isEmpty()


@pytest.mark.parametrize(
    ("rows", "failing"),
    [
        ([(0.6, 0.2, 0), (0.4, 0.8, 1)], set()),
        ([(0.4, 0.2, 0), (0.6, 0.8, 1)], {"beats_baseline"}),
        ([(0.6, 0.5, 0), (0.4, 0.5, 1)], {"minimum_auc"}),
        ([(0.6, 0.7, 0), (0.4, 0.8, 1)], {"calibration_gap"}),
        ([(0.6, 0.2, 0), (0.4, 0.8, 1), (0.5, 1.5, 1)], {"scores_in_range"}),
        (
            [(0.6, 0.2, 0), (0.4, 0.8, 1), (0.5, None, 1)],
            {"scores_in_range", "scores_present"},
        ),
    ],
)
def test_each_release_gate_can_fail(spark, rows, failing):
    scored_df = create_df(spark, SCORE_SCHEMA, *rows)
    gates_df = evaluation.model_gates(
        scored_df, evaluation.model_metrics(scored_df, "accepted")
    )
    assert {row.gate for row in gates_df.collect() if not row.passed} == failing


@pytest.mark.parametrize(
    ("scores", "labels"),
    [
        ([0.2, 0.9], [0, 1]),
        ([0.1, 0.2, 0.3, 0.8, 0.9], [1, 1, 1, 0, 0]),
        ([0.001] * 5000 + [0.002, 0.999], [0] * 5000 + [1, 1]),
        ([0.001] * 500 + [0.002] * 500 + [1.0], [0] * 500 + [1] * 500 + [0]),
        ([n / 2000 for n in range(2000)], [0] * 1900 + [1] * 100),
        ([0.1, 0.5, 0.9], [0, 0, 0]),
    ],
    ids=["two rows", "reversed", "rare positives", "outlier", "separable", "one class"],
)
def test_platt_fit_matches_reference_solution(spark, scores, labels):
    fit = fit_platt(
        create_df(spark, "score double, label int", *zip(scores, labels)),
        "score",
        "label",
    )
    assert fit.calibration == pytest.approx(
        fit_reference_platt(scores, labels), rel=1e-7, abs=1e-9
    )


@pytest.mark.parametrize("rows", [[], [(0.5, 0), (0.5, 1)]])
def test_platt_fit_requires_two_distinct_scores(spark, rows):
    fit = fit_platt(
        create_df(spark, "score double, label int", *rows), "score", "label"
    )
    assert fit.calibration == (None, None) and fit.flat == (0.0, 0.0)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_campaign_scores_are_recalibrated_on_labelled_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_pdf = run_sql(
        data_dir, "FROM past_campaign WHERE gbt_score BETWEEN 0 AND 1"
    ).to_pandas()
    labelled_pdf = valid_pdf[valid_pdf.accepted.isin([0, 1])]
    slope, intercept = fit_reference_platt(
        labelled_pdf.gbt_score, labelled_pdf.accepted
    )
    positives = int(labelled_pdf.accepted.sum())
    assert_same_rows(
        jobs.fit_platt_calibration(spark, data_dir),
        [(positives, len(labelled_pdf) - positives, slope, intercept)],
    )

    def assign_segments(scores):
        return np.select([scores <= 0.4, scores <= 0.7], ["Low", "Medium"], "High")

    scores = 1 / (1 + np.exp(-slope * valid_pdf.gbt_score - intercept))
    assert_same_rows(
        jobs.recalibrate_scores(spark, data_dir),
        zip(
            valid_pdf.account_id,
            scores,
            assign_segments(valid_pdf.gbt_score),
            assign_segments(scores),
        ),
    )
