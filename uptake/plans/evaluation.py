"""Jobs that evaluate the delivered scores of a past campaign against observed outcomes.

Models are compared on the rows that have a known outcome and a valid score from both.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.features import KEY
from uptake.functions.scores import is_probability, segment
from uptake.operators import evaluation
from uptake.operators.calibration import PlattFit, fit_platt
from uptake.operators.reshape import constant_rows
from uptake.sources.tables import read_table
from uptake.warehouse import Warehouse

OUTCOME = "accepted"


def campaign_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute counts, ROC-AUC, average precision and calibration metrics for both models."""
    return evaluation.model_metrics(_read_campaign(spark, source), OUTCOME)


def roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's exact ROC-AUC, giving ties half credit."""
    return campaign_metrics(spark, source).select(
        "model", "positives", "negatives", "auc_roc"
    )


def average_precision(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's exact average precision, with the positive rate as a random baseline."""
    return campaign_metrics(spark, source).select("model", "positive_rate", "pr_auc")


def ranking_metrics_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate both models' ROC-AUC and average precision without sorting."""
    return evaluation.estimate_model_metrics(_read_campaign(spark, source), OUTCOME)


def threshold_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for choosing a score threshold."""
    return evaluation.threshold_curve(_read_predictions(spark, source))


def calibration_curve(spark: SparkSession, source: str, buckets: int = 10) -> DataFrame:
    """Compare each model's mean score with the observed positive rate per bucket."""
    return evaluation.calibration_curve(
        _read_predictions(spark, source), buckets=buckets
    )


def campaign_gains(spark: SparkSession, source: str) -> DataFrame:
    """Compute cumulative gains and lift by decile, for sizing a campaign to a budget."""
    evaluable_df = evaluation.filter_evaluable_rows(
        _read_campaign(spark, source), OUTCOME
    )
    return evaluation.gains_table(evaluable_df, "gbt_score", OUTCOME)


def score_validity(spark: SparkSession, source: str) -> DataFrame:
    """Return the delivered scores that are null, NaN or outside [0, 1]."""
    return evaluation.invalid_scores(_read_campaign(spark, source))


def model_gates(spark: SparkSession, source: str) -> DataFrame:
    """Return the observed value, threshold and pass/fail status of the five release gates."""
    return evaluation.model_gates(
        _read_campaign(spark, source), campaign_metrics(spark, source)
    )


def metrics_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Compute GBT ranking and calibration metrics by region; unknown regions form one group."""
    regions = Warehouse(spark, source).account_regions
    predictions = (
        evaluation.filter_evaluable_rows(_read_campaign(spark, source), OUTCOME)
        .join(regions, KEY, "left")
        .select(
            "region", F.col("gbt_score").alias("score"), F.col(OUTCOME).alias("outcome")
        )
    )
    return evaluation.ranking_metrics(predictions, "region").select(
        "region", "accounts", "positives", "auc_roc", "pr_auc", "calibration_gap"
    )


def fit_platt_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Fit Platt scaling to the GBT scores and return the class counts, slope and intercept."""
    fit = _platt_fit(_read_campaign(spark, source))
    schema = "positives bigint, negatives bigint, slope double, intercept double"
    return constant_rows(
        spark, [(fit.positives, fit.negatives, *fit.calibration)], schema
    )


def recalibrate_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return valid GBT scores recalibrated on the known outcomes, with old and new segments."""
    campaign = _read_campaign(spark, source)
    original_score = F.col("gbt_score")
    calibrated_score = _platt_fit(campaign).calibration.apply(original_score)
    return campaign.filter(is_probability(original_score)).select(
        KEY,
        calibrated_score.alias("score"),
        segment(original_score).alias("old_segment"),
        segment(calibrated_score).alias("new_segment"),
    )


def _read_campaign(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "past_campaign")


def _read_predictions(spark: SparkSession, source: str) -> DataFrame:
    evaluable_df = evaluation.filter_evaluable_rows(
        _read_campaign(spark, source), OUTCOME
    )
    return evaluation.unpivot_predictions(evaluable_df, OUTCOME)


def _platt_fit(campaign: DataFrame) -> PlattFit:
    evaluable_df = evaluation.filter_evaluable_rows(campaign, OUTCOME, models=["gbt"])
    return fit_platt(evaluable_df, "gbt_score", OUTCOME)
