"""Jobs that select, size and export a campaign's audience."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.scores import SEGMENTS, is_probability
from uptake.operators import targeting
from uptake.operators.targeting import HIGH_SCORE
from uptake.plans.publishing import campaign_scores, scored_accounts
from uptake.sources import exports
from uptake.sources.tables import read_table
from uptake.warehouse import Warehouse
from uptake.workspace import output_folder

# Segments selected by default in the analyst view.
DEFAULT_SEGMENTS = ("High", "Medium")


def export_published_targets(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    segments: Sequence[str] = SEGMENTS,
    min_score: float = HIGH_SCORE,
) -> DataFrame:
    """Filter and rank the scores published in `source`, and export the list for the offer tool.

    The CSV is sorted by rank; the returned DataFrame also includes the rank as a column.
    """
    targets = targeting.targeting_list(
        exports.SCORES.read(spark, source), segments, min_score
    )
    exports.TARGETS.write(targets, output_folder(spark, dest))
    return targets


def export_targeting_list(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    segments: Sequence[str] = SEGMENTS,
    min_score: float = HIGH_SCORE,
) -> DataFrame:
    """Publish a campaign's scores, and run `export_published_targets` on them."""
    dest = output_folder(spark, dest)
    scored_accounts(spark, source, dest)
    return export_published_targets(spark, dest, dest, segments, min_score)


def targeting_display(
    spark: SparkSession,
    source: str,
    segments: Sequence[str] = DEFAULT_SEGMENTS,
    min_score: float = 0.0,
    headings: bool = False,
) -> DataFrame:
    """Return the ranked list with column names like `driver_1`, or `Driver 1` with `headings`."""
    targets = targeting.targeting_list(
        campaign_scores(spark, source), segments, min_score
    )
    return (
        targeting.display_columns(targets)
        if headings
        else targeting.snake_case_columns(targets)
    )


def top_targets_per_district(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Return the top-scoring accounts per district, as a call list for each branch."""
    warehouse = Warehouse(spark, source)
    return targeting.top_targets_per_district(
        campaign_scores(spark, source),
        warehouse.stg_accounts,
        warehouse.stg_districts,
        count,
    )


def audience_size(
    spark: SparkSession,
    source: str,
    segments: Sequence[str] = DEFAULT_SEGMENTS,
    min_score: float = 0.0,
) -> DataFrame:
    """Return the number of accounts matching `segments` and `min_score`, and the overall total."""
    return targeting.audience_size(campaign_scores(spark, source), segments, min_score)


def audience_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Return the audience size for every segment combination and minimum-score slider value."""
    return targeting.audience_sizes(campaign_scores(spark, source))


def score_cutoffs_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the score cutoff that selects each percentage of accounts, from 1 to 99%."""
    valid_df = read_table(spark, source, "past_campaign").filter(
        is_probability(F.col("gbt_score"))
    )
    return targeting.estimate_cutoffs(valid_df, "gbt_score")
