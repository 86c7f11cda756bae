"""Select target accounts for the offer. Inputs are published scores, which are already rounded."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.features import KEY
from uptake.functions.scores import SCORE_STEPS, SEGMENTS, quantize_score
from uptake.operators.ordering import with_rank
from uptake.operators.reshape import explode_records, union_all
from uptake.operators.scoring import DRIVER_RANKS

# Published scores at or above this threshold count as high propensity.
HIGH_SCORE = 0.70

# Analyst-facing display name for each published column.
HEADINGS = {
    "account_id": "Account ID",
    "score": "Propensity Score",
    "segment": "Segment",
    **{
        f"shap_{rank}_{suffix}": f"{heading} {rank}"
        for rank in DRIVER_RANKS
        for suffix, heading in (("name", "Driver"), ("value", "Impact"))
    },
}

# The quantile sketch's rank error is 1 / accuracy, a tenth of the tolerance for estimated cutoffs.
_CUTOFF_ACCURACY = 10_000


def filter_targets(
    scored: DataFrame, segments: Sequence[str] = SEGMENTS, min_score: float = 0.0
) -> DataFrame:
    """Return accounts in the given segments with a score of at least `min_score`."""
    return scored.filter(_is_target(segments, min_score))


def targeting_list(
    scored: DataFrame, segments: Sequence[str] = SEGMENTS, min_score: float = 0.0
) -> DataFrame:
    """Apply `filter_targets` and add `target_rank`, by descending score, then lowest account id."""
    return with_rank(
        filter_targets(scored, segments, min_score), _ranking_order(), "target_rank"
    )


def display_columns(targets: DataFrame) -> DataFrame:
    """Rename published columns to their analyst-facing display names, such as `Driver 1`."""
    return targets.withColumnsRenamed(HEADINGS)


def snake_case_columns(targets: DataFrame) -> DataFrame:
    """Rename published columns to snake_case display names for tables, such as `driver_1`."""
    renames = {
        column: heading.lower().replace(" ", "_")
        for column, heading in HEADINGS.items()
    }
    return targets.withColumnsRenamed(renames)


def top_targets_per_district(
    scored: DataFrame, accounts: DataFrame, districts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` highest-scoring accounts for each district in `districts`."""
    # Spark applies the rank limit within each task before the shuffle, which prunes large districts
    # early. Joining the districts first would shuffle all of a district's rows to one task.
    rank = F.row_number().over(
        Window.partitionBy("district_id").orderBy(*_ranking_order())
    )
    return (
        scored.join(accounts, KEY)
        .withColumn("district_rank", rank)
        .filter(F.col("district_rank") <= top_n)
        .join(districts, "district_id")
        .select(
            "district_id", "district_name", "district_rank", KEY, "score", "segment"
        )
    )


def audience_size(
    scored: DataFrame, segments: Sequence[str] = SEGMENTS, min_score: float = 0.0
) -> DataFrame:
    """Return one row with the count of accounts matching the filters and the total count."""
    return scored.agg(
        F.count_if(_is_target(segments, min_score)).alias("audience"),
        F.count("*").alias("total_accounts"),
    )


def audience_sizes(scored: DataFrame) -> DataFrame:
    """Compute the audience size for every segment combination and whole-percent minimum score."""
    percent = F.floor(quantize_score(F.col("score")) * 100 / SCORE_STEPS).alias(
        "percent"
    )
    # The histogram has a few hundred rows regardless of the number of accounts. The placeholder row
    # keeps every slider position in the result when there are no accounts.
    placeholder = scored.sparkSession.range(1).select(F.lit(0).alias("count"))
    histogram = union_all([scored.groupBy("segment", percent).count(), placeholder])

    def count_audience(segment: str) -> Column:
        is_target = (F.col("segment") == segment) & (
            F.col("percent") >= F.col("min_percent")
        )
        return F.sum(F.when(is_target, F.col("count")).otherwise(0)).alias(segment)

    subset_sizes = range(1, len(SEGMENTS) + 1)
    subsets = [
        subset for size in subset_sizes for subset in combinations(SEGMENTS, size)
    ]
    audiences = explode_records(
        {"segments": "+".join(subset), "audience": sum(map(F.col, subset))}
        for subset in subsets
    )
    return (
        histogram.withColumn("min_percent", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy("min_percent")
        .agg(*map(count_audience, SEGMENTS), F.sum("count").alias("total_accounts"))
        .select(audiences, "min_percent", "total_accounts")
        .select("segments", "min_percent", "audience", "total_accounts")
    )


def estimate_cutoffs(df: DataFrame, score_col: str) -> DataFrame:
    """Estimate the minimum score of the top N percent of accounts, for N from 1 to 99."""
    quantiles = [(100 - percent) / 100 for percent in range(1, 100)]
    summary = df.agg(
        F.percentile_approx(score_col, quantiles, _CUTOFF_ACCURACY).alias("cutoffs"),
        F.count(score_col).alias("total_accounts"),
    )
    cutoffs = summary.select(
        F.posexplode("cutoffs").alias("place", "min_score"), "total_accounts"
    )
    return cutoffs.select(
        (F.col("place") + 1).alias("top_percent"), "min_score", "total_accounts"
    )


def _is_target(segments: Sequence[str], min_score: float) -> Column:
    if unknown := set(segments) - set(SEGMENTS):
        raise ValueError(f"unknown segments {sorted(unknown)}; choose from {SEGMENTS}")
    return F.col("segment").isin(list(segments)) & (F.col("score") >= min_score)


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.asc(KEY)]
