"""Jobs that publish a campaign's delivered model output as tables and files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.features import FEATURES
from uptake.functions.scores import is_probability
from uptake.operators import scoring
from uptake.operators.evaluation import published_metrics
from uptake.plans.evaluation import campaign_metrics
from uptake.sources import exports
from uptake.sources.tables import read_table
from uptake.workspace import output_folder


def segment_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's rounded score and segment (Low, Medium or High)."""
    return scoring.segment_scores(
        read_table(spark, source, "past_campaign"), "gbt_score"
    )


def top_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's top three features by absolute SHAP value."""
    return scoring.top_drivers(read_table(spark, source, "past_campaign"))


def campaign_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the score, segment and top three drivers of each account with a valid GBT score."""
    valid_df = read_table(spark, source, "past_campaign").filter(
        is_probability(F.col("gbt_score"))
    )
    return scoring.scored_accounts(valid_df, "gbt_score")


def scored_accounts(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Publish `campaign_scores` as CSV, and return the published rows."""
    return exports.SCORES.write(
        campaign_scores(spark, source), output_folder(spark, dest)
    )


def global_importance(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Publish and return all features ranked by mean absolute SHAP value."""
    importance = scoring.global_importance(read_table(spark, source, "past_campaign"))
    published_df = exports.IMPORTANCE.write(importance, output_folder(spark, dest))
    return scoring.top_features(published_df, len(FEATURES))


def export_metrics(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Publish both models' ROC-AUC and average precision as one JSON object, and return it."""
    metrics = published_metrics(campaign_metrics(spark, source))
    return exports.METRICS.write(metrics, output_folder(spark, dest))
