"""Summaries of published scores and metrics, for the dashboard and for analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.features import KEY, LABEL
from uptake.functions.numbers import count_text, metric_text
from uptake.functions.scores import SCORE_STEPS, quantize_score
from uptake.operators.evaluation import MODELS
from uptake.operators.reshape import explode_records, concat_columns
from uptake.operators.scoring import DRIVER_RANKS
from uptake.operators.targeting import HIGH_SCORE

METRIC_HEADINGS = {"auc_roc": "AUC-ROC", "pr_auc": "PR-AUC"}


def kpi_summary(
    scored: DataFrame, metrics: DataFrame, threshold: float = HIGH_SCORE
) -> DataFrame:
    """Return the four headline KPIs as numbers and as display text."""
    counts = scored.agg(
        F.count("*").alias("accounts_scored"),
        F.count_if(F.col("score") >= threshold).alias("high_propensity"),
    )
    gbt_metrics = metrics.select("gbt_auc_roc", "gbt_pr_auc")
    return concat_columns(counts, gbt_metrics).withColumns(
        {f"{name}_text": count_text(F.col(name)) for name in counts.columns}
        | {f"{name}_text": metric_text(F.col(name)) for name in gbt_metrics.columns}
    )


def score_histogram(scored: DataFrame, bins: int = 40) -> DataFrame:
    """Count accounts by segment and equal-width score bin.

    Each bin includes its lower edge; the last bin also includes 1.
    """
    bin_idx = F.least(
        F.floor(quantize_score(F.col("score")) * bins / SCORE_STEPS), F.lit(bins - 1)
    )
    return (
        scored.groupBy((bin_idx + 1).cast("int").alias("bin_no"), "segment")
        .agg(F.count("*").alias("accounts"))
        .select(
            "bin_no",
            "segment",
            ((F.col("bin_no") - 1) / bins).alias("bin_start"),
            "accounts",
        )
    )


def model_comparison(metrics: DataFrame) -> DataFrame:
    """Unpivot the single row of published metrics into one row per model and metric."""
    return metrics.select(
        explode_records(
            {"model": model, "metric": heading, "score": F.col(f"{model}_{metric}")}
            for model in MODELS
            for metric, heading in METRIC_HEADINGS.items()
        )
    )


def segment_profile(scored: DataFrame, mart: DataFrame) -> DataFrame:
    """Aggregate account scores and mart features by segment."""
    return (
        scored.join(mart, KEY)
        .groupBy("segment")
        .agg(
            F.count("*").alias("accounts"),
            F.avg("score").alias("mean_score"),
            F.avg("client_age").alias("mean_age"),
            F.avg("avg_balance").alias("mean_balance"),
            F.avg("avg_monthly_transaction_count").alias("mean_monthly_count"),
            (F.count_if("has_card") / F.count("*")).alias("card_share"),
            (F.count_if(F.col(LABEL) == 1) / F.count("*")).alias("adopter_share"),
        )
    )


def driver_mix_by_segment(scored: DataFrame) -> DataFrame:
    """Summarize how often each feature is a top driver, and its impact direction, per segment."""
    drivers = explode_records(
        {
            "rank": rank,
            "feature": F.col(f"shap_{rank}_name"),
            "impact": F.col(f"shap_{rank}_value"),
        }
        for rank in DRIVER_RANKS
    )
    return (
        scored.select("segment", drivers)
        .filter(F.col("feature").isNotNull())
        .groupBy("segment", "feature")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(F.col("rank") == 1).alias("first_count"),
            F.count_if(F.col("impact") > 0).alias("up_count"),
            F.count_if(F.col("impact") < 0).alias("down_count"),
            F.avg(F.abs("impact")).alias("mean_abs_impact"),
        )
    )
