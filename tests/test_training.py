"""Tests for model fitting and the training pipeline, from the mart to published results."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_same_rows, read_file_contents, stopped_before
from uptake.errors import ChecksFailed
from uptake.features import (
    CATEGORY_FEATURES,
    FEATURES,
    FLAG_FEATURES,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
)
from uptake.operators import boosting, learners
from uptake.operators.learners import BoostingSettings
from uptake.operators.preparation import filter_split
from uptake.plans import modelling, preparation, rescoring, training
from uptake.sources import exports
from uptake.sources.tables import read_table, write_table
from uptake.training import TrainingRun

# Fewer trees with a higher learning rate; no test here depends on the number of trees.
FAST_SETTINGS = BoostingSettings(trees=8, learning_rate=0.3, min_leaf_rows=10)


@pytest.fixture(scope="module")
def built(spark, sample, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("built"))
    modelling.propensity_mart(spark, sample, warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="module")
def run(spark, built):
    return TrainingRun(read_table(spark, built, "propensity_mart"), FAST_SETTINGS)


@pytest.fixture(scope="module")
def scored(run):
    return run.model.score(run.baseline.score(run.rows, "lr_score")).toPandas()


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_baseline_matches_l2_logistic_regression_on_train_split(spark, request, data):
    source = request.getfixturevalue(data)
    result, standardized, one_hot = (
        job(spark, source).toPandas().set_index(KEY).sort_index()
        for job in (
            training.fit_baseline,
            preparation.standardize_features,
            preparation.one_hot_features,
        )
    )
    inputs = np.hstack(
        [standardized[[*NUMERIC_FEATURES, *FLAG_FEATURES]].fillna(0.0)]
        + [np.stack(one_hot[f"{name}_indicators"]) for name in CATEGORY_FEATURES]
    )
    is_train = (result.split == "train").to_numpy()
    labels = result[LABEL].to_numpy()[is_train]
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    *coefficients, intercept = brute_force.fit_logistic_regression(
        inputs[is_train], labels, weights, ridge=1
    )
    expected = 1 / (1 + np.exp(-inputs @ coefficients - intercept))
    np.testing.assert_allclose(result.score, expected, atol=0.002)


def test_exported_tree_scores_match_mllib_model(run, monkeypatch):
    fit_calls, original_fit = [], GBTClassifier.fit

    def recording_fit(estimator, dataset):
        fit_calls.append((original_fit(estimator, dataset), dataset))
        return fit_calls[-1][0]

    monkeypatch.setattr(GBTClassifier, "fit", recording_fit)
    # Use more card types than bins, include nulls, and make the label depend on the card type.
    card_code = F.pmod(F.hash(KEY), F.lit(24))
    train_df = filter_split(run.rows, "train").withColumns(
        {
            "card_type": F.when(card_code > 2, card_code.cast("string")),
            LABEL: F.when(card_code % 5 < 2, 1 - F.col(LABEL)).otherwise(F.col(LABEL)),
        }
    )
    trees = learners.fit_boosted(train_df, replace(FAST_SETTINGS, bins=16))

    [(model, dataset)] = fit_calls
    expected = sorted(row.probability[1] for row in model.transform(dataset).collect())
    assert sorted(
        row.raw_score for row in trees.score(train_df).collect()
    ) == pytest.approx(expected)
    assert any(node.feature == "card_type" for node in trees.nodes)
    root_covers = [node.cover for node in trees.nodes if node.node_no == 1]
    assert root_covers == [len(expected)] * FAST_SETTINGS.trees


def generate_training_rows(spark, num_rows, **overrides):
    """Generate training rows with numeric noise; `overrides` maps columns to SQL over `id`."""
    columns = {name: f"double(hash(id, '{name}'))" for name in NUMERIC_FEATURES}
    columns |= dict.fromkeys(CATEGORY_FEATURES, "'same'") | dict.fromkeys(
        FLAG_FEATURES, "true"
    )
    columns |= {KEY: "id", **overrides}
    return spark.range(num_rows).select(
        *[F.expr(sql).alias(name) for name, sql in columns.items()]
    )


@pytest.mark.parametrize("kinds", [400, 600])
def test_boosting_distinguishes_high_cardinality_categories(spark, kinds):
    label = {LABEL: f"pmod(hash(id % {kinds}), 2)"}
    train_df = generate_training_rows(
        spark, 40 * kinds, card_type=f"string(id % {kinds})", **label
    )
    scored_df = learners.fit_boosted(train_df, BoostingSettings(trees=1)).score(
        train_df
    )
    assert scored_df.where(F.abs(F.col("raw_score") - F.col(LABEL)) > 0.2).count() == 0


def test_excessive_cardinality_raises_error_with_column_name(spark):
    train_df = generate_training_rows(
        spark, 10_001, gender="string(id)", **{LABEL: "id % 2"}
    )
    with pytest.raises(ValueError, match="gender has 10,001 values"):
        learners.fit_boosted(train_df)


def test_trees_are_independent_of_cluster_parallelism(spark, monkeypatch):
    partition_counts = []
    original_fit = GBTClassifier.fit

    def recording_fit(estimator, dataset):
        partition_counts.append(dataset.rdd.getNumPartitions())
        return original_fit(estimator, dataset)

    def fit_nodes(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        trees = learners.fit_boosted(
            train_df.repartition(cores), BoostingSettings(trees=2, depth=3)
        )
        return [
            node._replace(leaf_value=round(node.leaf_value, 9)) for node in trees.nodes
        ]

    monkeypatch.setattr(GBTClassifier, "fit", recording_fit)
    label = (
        "int(hash(id, 'avg_balance') / 2 + hash(id, 'client_age') / 4 > hash(id) / 4)"
    )
    train_df = generate_training_rows(spark, 110_000, **{LABEL: label})
    assert fit_nodes(2) == fit_nodes(4) and partition_counts == [3, 3]


def test_calibration_is_fitted_on_cal_split(run, scored):
    cal = scored[scored.split == "cal"]
    positives = cal[LABEL].sum()
    negatives = (1 - cal[LABEL]).sum()
    targets = np.where(
        cal[LABEL] == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    assert run.model.calibration == pytest.approx(
        brute_force.fit_logistic_regression(cal.raw_score, targets)
    )


def test_metrics_are_computed_on_test_split(run, scored):
    test = scored[scored.split == "test"]
    metrics = {row.model: row for row in run.metrics.collect()}
    for model, row in metrics.items():
        assert (row.accounts, row.positives) == (len(test), test[LABEL].sum())
        expected = brute_force.roc_auc(test[f"{model}_score"], test[LABEL])
        assert row.auc_roc == pytest.approx(expected)
    assert metrics["gbt"].auc_roc > 0.75 and metrics["gbt"].calibration_gap < 0.05


def test_validation_reports_all_score_buckets_for_test_split(run, scored):
    test = scored[scored.split == "test"]
    report = run.validation.collect()
    metrics = {row.model: row for row in run.metrics.collect()}
    assert [row[:2] for row in report] == [
        (m, n) for m in ("gbt", "lr") for n in range(1, 11)
    ]
    for row in report:
        scores = test[f"{row.model}_score"]
        in_bucket = np.minimum(np.floor(scores * 10) + 1, 10) == row.bucket_no
        assert (row.accounts, row.positives) == (
            in_bucket.sum(),
            test[LABEL][in_bucket].sum(),
        )
        assert row.mean_score == (
            pytest.approx(scores[in_bucket].mean()) if row.accounts else None
        )
        assert row.pr_auc == metrics[row.model].pr_auc
        assert row.trees_win_pr_auc == (metrics["gbt"].pr_auc > metrics["lr"].pr_auc)


def test_warns_when_trees_do_not_beat_baseline_pr_auc(spark, awkward, tmp_path, caplog):
    settings = replace(FAST_SETTINGS, trees=1)
    report_df = training.validate_trained_models(
        spark, awkward, str(tmp_path), settings
    )
    assert [row.trees_win_pr_auc for row in report_df.collect()] == [False] * 20
    assert "PR-AUC" in caplog.text


def test_training_jobs_produce_consistent_results(spark, sample, run, scored):
    def run_job(job):
        return (
            job(spark, sample, FAST_SETTINGS).toPandas().set_index(KEY).loc[scored[KEY]]
        )

    raw = run_job(training.fit_boosted_trees)
    calibrated = run_job(training.fit_calibrated_model)
    for result in (raw, calibrated):
        assert list(result.split) == list(scored.split) and list(result[LABEL]) == list(
            scored[LABEL]
        )
        np.testing.assert_allclose(result.raw_score, scored.raw_score)
    slope, intercept = run.model.calibration
    np.testing.assert_allclose(
        1 / calibrated.score - 1, np.exp(-slope * raw.raw_score - intercept)
    )

    explained = run_job(training.explain_trained_model)
    log_odds = explained.base_value + np.stack(explained.attributions).sum(axis=1)
    np.testing.assert_allclose(1 / (1 + np.exp(-log_odds)), raw.raw_score)
    used_features = {node.feature for node in run.trees.nodes}
    assert not np.stack(explained.attributions)[
        :, [name not in used_features for name in FEATURES]
    ].any()

    test = calibrated[calibrated.split == "test"]
    auc = brute_force.roc_auc(test.score, test[LABEL])
    comparison_df = training.compare_trained_models(spark, sample, FAST_SETTINGS).where(
        "model = 'gbt'"
    )
    expected = ("gbt", len(test), test[LABEL].sum(), auc, test.score.mean())
    assert_same_rows(comparison_df.drop("pr_auc"), [expected])
    assert auc > 0.65 and abs(test.score.mean() - test[LABEL].mean()) < 0.1


def test_base_value_and_attributions_sum_to_log_odds(run, scored):
    total = scored.base_value + np.stack(scored.attributions).sum(axis=1)
    np.testing.assert_allclose(total, scored.log_odds, atol=1e-10)
    assert run.trees.base_value == pytest.approx(
        scored.log_odds[scored.split == "train"].mean()
    )


def test_publishes_outputs_and_preserves_them_when_later_run_fails_gate(
    spark, sample, built, tmp_path, caplog
):
    out = tmp_path / "out"
    result = training.train_from_mart(
        spark, built, str(out), FAST_SETTINGS, strict=True
    ).collect()

    assert_same_rows(exports.SCORES.read(spark, str(out)), result)
    [metrics_file] = (out / "metrics.json").glob("part-*")
    keys = list(json.loads(metrics_file.read_text()))
    assert keys == ["lr_auc_roc", "lr_pr_auc", "gbt_auc_roc", "gbt_pr_auc"]
    names, importance = zip(*exports.IMPORTANCE.read(spark, str(out)).collect())
    assert sorted(names) == sorted(FEATURES)
    assert list(importance) == sorted(importance, reverse=True)
    assert_same_rows(
        rescoring.rescore_accounts(spark, sample, model=str(out / "model")), result
    )
    assert exports.VALIDATION.read(spark, str(out)).count() == 20

    published = read_file_contents(out)
    all_negative_df = read_table(spark, built, "propensity_mart").withColumn(
        LABEL, F.lit(0)
    )
    write_table(all_negative_df, str(tmp_path), "propensity_mart")
    unpublished_df = training.train_from_mart(
        spark, str(tmp_path), str(out), FAST_SETTINGS
    )
    assert unpublished_df.where("score between 0 and 1").count() == len(result)
    assert "minimum_auc" in caplog.text and read_file_contents(out) == published


def test_interrupted_publish_preserves_previous_outputs(run, tmp_path):
    training.publish(run, str(tmp_path))
    published = read_file_contents(tmp_path)
    with stopped_before("parameters.json"):
        training.publish(run, str(tmp_path))
    assert read_file_contents(tmp_path) == published


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_insufficient_data_fails_gates_without_crashing(spark, request, tmp_path, data):
    source = request.getfixturevalue(data)
    settings = replace(FAST_SETTINGS, trees=2)
    with pytest.raises(ChecksFailed, match="minimum_auc"):
        training.train_and_publish(spark, source, str(tmp_path), settings, strict=True)
    assert not read_file_contents(tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        training.fit_boosted_trees,
        training.fit_calibrated_model,
        training.explain_trained_model,
    ],
)
def test_all_edge_case_accounts_are_scored(spark, awkward, job):
    rows = job(
        spark, awkward, replace(FAST_SETTINGS, trees=2, min_leaf_rows=1)
    ).collect()
    assert len(rows) == 7 and not any(None in row for row in rows)


def test_boosting_scales_partition_size_before_count_and_keeps_all_rows(
    spark, monkeypatch
):
    partition_counts = []
    original_fit = GBTClassifier.fit

    def recording_fit(estimator, dataset):
        partition_counts.append(dataset.rdd.getNumPartitions())
        return original_fit(estimator, dataset)

    monkeypatch.setattr(GBTClassifier, "fit", recording_fit)
    train_df = generate_training_rows(spark, 460_000, **{LABEL: "id % 2"})
    trees = learners.fit_boosted(train_df, BoostingSettings(trees=1, depth=1))
    assert partition_counts == [8] and trees.nodes[0].cover == 460_000
    assert [
        learners.boosting_tasks(num_rows) for num_rows in (1, 3_000_000, 30_000_000)
    ] == [1, 8, 80]


def force_block_boosting(monkeypatch):
    """Force block boosting for any training set size, and fail if GBTClassifier.fit is called."""
    monkeypatch.setattr(learners, "MAX_MLLIB_BOOSTING_ROWS", 0)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("boosted row by row")
    )


def test_block_boosting_matches_mllib_trees(spark, monkeypatch):
    signal = "hash(id, 'avg_balance') / 2 + hash(id % 7) / 4 + hash(id % 5) / 4"
    train_df = generate_training_rows(
        spark,
        30_000,
        card_type="nullif(string(id % 7), '3')",
        client_age="double(id % 5 - 2)",
        min_balance_ever="double(null)",
        **{LABEL: f"int({signal} > hash(id) / 2 + 5e8)"},
    )
    settings = BoostingSettings(
        trees=6, learning_rate=0.3, depth=4, min_leaf_rows=200, bins=32
    )
    monkeypatch.setattr(learners, "ROWS_PER_TASK", 5_000)
    expected = learners.fit_boosted(train_df, settings).nodes

    force_block_boosting(monkeypatch)
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 4)
    monkeypatch.setattr(boosting, "BYTES_PER_SUM", 200_000)
    nodes = learners.fit_boosted(train_df, settings).nodes
    assert [node[:-1] for node in nodes] == [node[:-1] for node in expected]
    assert [node.leaf_value for node in nodes] == pytest.approx(
        [n.leaf_value for n in expected]
    )
    assert {"card_type", "client_age", "avg_balance"} <= {
        node.feature for node in nodes
    }


def test_block_boosting_breaks_split_ties_by_feature_order(spark, monkeypatch):
    force_block_boosting(monkeypatch)
    # Each numeric feature separates even and odd ids, but sums even-id residuals in different bins.
    feature_exprs = {
        n: f"if(id % 2 = 1, 100, pmod(hash(id, '{n}'), 40))" for n in NUMERIC_FEATURES
    }
    train_df = generate_training_rows(
        spark, 3_000, **feature_exprs, **{LABEL: "int(id % 2 = 1 and id % 7 > 1)"}
    )
    trees = learners.fit_boosted(train_df, BoostingSettings(trees=4, depth=1))
    assert [node.feature for node in trees.nodes if node.node_no == 1] == [
        FEATURES[0]
    ] * 4


def test_block_boosting_matches_mllib_validation_report(spark, sample, monkeypatch):
    settings = replace(FAST_SETTINGS, depth=2, min_leaf_rows=50)
    expected = training.validate_trained_models(
        spark, sample, settings=settings
    ).collect()
    force_block_boosting(monkeypatch)
    assert_same_rows(
        training.validate_trained_models(spark, sample, settings=settings), expected
    )
