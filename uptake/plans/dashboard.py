"""Jobs that build the targeting dashboard tables, together or individually."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import reports, scoring, targeting
from uptake.operators.evaluation import published_metrics
from uptake.operators.funnel import funnel_conversion
from uptake.operators.reshape import prepend_literal_columns, union_all
from uptake.plans import publishing
from uptake.plans.evaluation import campaign_metrics
from uptake.plans.funnel import export_funnel
from uptake.plans.publishing import campaign_scores
from uptake.plans.targeting import DEFAULT_SEGMENTS
from uptake.session import run_concurrently
from uptake.sources.exports import read_outputs
from uptake.sources.tables import read_table, write_tables
from uptake.warehouse import Warehouse
from uptake.workspace import output_folder

# The column of each panel whose sum is reported as a control total.
CONTROL_COLUMNS = {
    "kpi_summary": "accounts_scored",
    "score_histogram": "accounts",
    "targeting_display": "propensity_score",
    "funnel_conversion": "accounts",
    "top_features": "mean_abs_shap",
    "model_comparison": "score",
}


def build_panels(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    segments: Sequence[str] = DEFAULT_SEGMENTS,
    min_score: float = 0.0,
) -> DataFrame:
    """Build and write the six panel tables using only the four files published in `source`.

    The filters apply only to the targeting list. Returns each panel's row count and control total.
    """
    outputs = read_outputs(spark, source)
    targets = targeting.targeting_list(outputs.scores, segments, min_score)
    panels = {
        "kpi_summary": reports.kpi_summary(outputs.scores, outputs.metrics),
        "score_histogram": reports.score_histogram(outputs.scores),
        "targeting_display": targeting.snake_case_columns(targets),
        "funnel_conversion": funnel_conversion(outputs.funnel),
        "top_features": scoring.top_features(outputs.importance),
        "model_comparison": reports.model_comparison(outputs.metrics),
    }
    stored_panels = write_tables(spark, panels, output_folder(spark, dest))

    def compute_control_totals(name: str) -> DataFrame:
        total = F.zeroifnull(F.sum(CONTROL_COLUMNS[name])).cast("double")
        return stored_panels[name].agg(
            F.count("*").alias("row_count"), total.alias("total")
        )

    return union_all(
        prepend_literal_columns(compute_control_totals(name), panel=name)
        for name in panels
    )


def refresh_dashboard(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    segments: Sequence[str] = DEFAULT_SEGMENTS,
    min_score: float = 0.0,
) -> DataFrame:
    """Publish campaign scores, feature importance, metrics and the funnel, then build the panels."""
    dest = output_folder(spark, dest)
    jobs = (
        publishing.scored_accounts,
        publishing.global_importance,
        publishing.export_metrics,
        export_funnel,
    )
    run_concurrently(spark, lambda job: job(spark, source, dest), jobs)
    return build_panels(spark, dest, f"{dest}/panels", segments, min_score)


def kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return scored and high-propensity account counts and both GBT metrics, as numbers and text."""
    metrics = published_metrics(campaign_metrics(spark, source))
    return reports.kpi_summary(campaign_scores(spark, source), metrics)


def score_histogram(spark: SparkSession, source: str, bins: int = 40) -> DataFrame:
    """Count all scored accounts by score bin and segment."""
    return reports.score_histogram(campaign_scores(spark, source), bins)


def top_features(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Return the top features by mean absolute SHAP value."""
    importance = scoring.mean_attributions(read_table(spark, source, "past_campaign"))
    return scoring.top_features(importance, count)


def model_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Return the published metrics by model and metric."""
    return reports.model_comparison(published_metrics(campaign_metrics(spark, source)))


def segment_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each segment by mean age, balance and activity, and by card and loan rates."""
    mart = Warehouse(spark, source).propensity_mart
    return reports.segment_profile(campaign_scores(spark, source), mart)


def driver_mix_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Return the most frequent positive and negative score drivers in each segment."""
    return reports.driver_mix_by_segment(campaign_scores(spark, source))
