"""Jobs that train the adoption models and publish their results."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.errors import ChecksFailed
from uptake.features import KEY, LABEL
from uptake.operators import evaluation, scoring
from uptake.operators.learners import BoostingSettings
from uptake.plans.modelling import propensity_mart
from uptake.sources import exports
from uptake.sources.models import MODEL_FOLDER, write_model
from uptake.sources.replacing import replacing
from uptake.sources.tables import read_table
from uptake.training import TrainingRun
from uptake.warehouse import Warehouse
from uptake.workspace import output_folder

log = logging.getLogger(__name__)


def train_and_publish(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    strict: bool = False,
) -> DataFrame:
    """Build the mart from the raw tables in `source`, and run `train_from_mart` on it."""
    mart_folder = output_folder(spark, None)
    propensity_mart(spark, source, mart_folder)
    return train_from_mart(spark, mart_folder, dest, settings, strict)


def train_from_mart(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    strict: bool = False,
) -> DataFrame:
    """Train on the mart stored in `source`, and publish the model with its scores and reports.

    Returns every account with its calibrated score, segment and top three drivers. If a release
    gate fails, `dest` is left unchanged. Failed gates are logged as a warning or, with `strict`,
    raised as `ChecksFailed`.
    """
    run = TrainingRun(read_table(spark, source, "propensity_mart"), settings)
    if gates_passed(run.gates, strict):
        publish(run, output_folder(spark, dest))
    return run.scored_accounts


def fit_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Fit the class-balanced logistic regression and return each account's probability."""
    run = TrainingRun(Warehouse(spark, source).propensity_mart)
    return run.baseline.score(run.rows, "score").select(KEY, "split", LABEL, "score")


def fit_boosted_trees(
    spark: SparkSession, source: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Fit the class-weighted boosted trees and return each account's uncalibrated probability."""
    run = TrainingRun(Warehouse(spark, source).propensity_mart, settings)
    return run.trees.score(run.rows).select(KEY, "split", LABEL, "raw_score")


def fit_calibrated_model(
    spark: SparkSession, source: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Fit the boosted trees and return each account's raw and calibrated probabilities."""
    run = TrainingRun(Warehouse(spark, source).propensity_mart, settings)
    scored = run.model.score(run.rows)
    return scored.select(
        KEY, "split", LABEL, "raw_score", F.col("gbt_score").alias("score")
    )


def compare_trained_models(
    spark: SparkSession, source: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Train and evaluate the baseline and the calibrated trees on the same train/test split."""
    return TrainingRun(
        Warehouse(spark, source).propensity_mart, settings
    ).metrics.select(
        "model",
        F.col("accounts").alias("test_rows"),
        F.col("positives").alias("test_positives"),
        "auc_roc",
        "pr_auc",
        "mean_score",
    )


def validate_trained_models(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train both models, and write their calibration curves and ranking metrics for the test set.

    Logs a warning rather than failing if the trees don't beat the baseline's PR-AUC.
    """
    run = TrainingRun(Warehouse(spark, source).propensity_mart, settings)
    return _report(run, output_folder(spark, dest))


def explain_trained_model(
    spark: SparkSession, source: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Train the boosted trees and attribute each account's log-odds to the 24 features."""
    run = TrainingRun(Warehouse(spark, source).propensity_mart, settings)
    explained = run.trees.explain(run.trees.score(run.rows))
    return explained.select(KEY, LABEL, "log_odds", "base_value", "attributions")


def gates_passed(gates: DataFrame, strict: bool) -> bool:
    """Return whether all release gates passed. Failures are logged or, with `strict`, raised."""
    failed = [row.gate for row in gates.collect() if not row.passed]
    if failed and strict:
        raise ChecksFailed(failed)
    if failed:
        log.warning(
            "not publishing, because release gates failed: %s", ", ".join(failed)
        )
    return not failed


def publish(run: TrainingRun, dest: str) -> None:
    """Write the outputs of a run that passed its gates, replacing previous ones in one commit."""
    spark = run.rows.sparkSession
    with replacing(spark, dest) as staging_path:
        exports.SCORES.write(run.scored_accounts, staging_path)
        exports.METRICS.write(evaluation.published_metrics(run.metrics), staging_path)
        exports.IMPORTANCE.write(scoring.global_importance(run.explained), staging_path)
        _report(run, staging_path)
        write_model(spark, run.model, f"{staging_path}/{MODEL_FOLDER}")


def _report(run: TrainingRun, dest: str) -> DataFrame:
    report = exports.VALIDATION.write(run.validation, dest)
    if not report.first().trees_win_pr_auc:
        log.warning("the trees don't beat the baseline on PR-AUC")
    return report
