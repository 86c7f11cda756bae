"""Transform model output (probabilities and feature attributions) into the published tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.features import FEATURES, KEY
from uptake.functions.numbers import published
from uptake.functions.scores import (
    has_valid_attributions,
    segment,
    top_attribution_indices,
)

DRIVER_RANKS = (1, 2, 3)


def segment_scores(df: DataFrame, score_col: str) -> DataFrame:
    """Return each account's rounded score and segment, both null if no segment applies.

    The segment is assigned from the unrounded score.
    """
    segment_name = segment(F.col(score_col))
    rounded_score = F.when(segment_name.isNotNull(), published(F.col(score_col)))
    return df.select(KEY, rounded_score.alias("score"), segment_name.alias("segment"))


def top_drivers(
    df: DataFrame, features: Sequence[str] = FEATURES, top_n: int = len(DRIVER_RANKS)
) -> DataFrame:
    """Return each account's `top_n` most influential features, one per row, with signed impact."""
    top_indices = top_attribution_indices(F.col("attributions"), len(features), top_n)
    exploded = df.select(
        KEY, "attributions", F.posexplode(top_indices).alias("place", "position")
    )
    name, impact = _name_and_impact(F.col("position"), features)
    rank = (F.col("place") + 1).alias("driver_rank")
    return exploded.select(KEY, rank, name.alias("feature"), impact.alias("impact"))


def scored_accounts(
    df: DataFrame, score_col: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build the published table of rounded scores, segments and top three drivers.

    Driver names and impacts are null for accounts without valid attributions.
    """
    top_indices = top_attribution_indices(
        F.col("attributions"), len(features), len(DRIVER_RANKS)
    )
    driver_cols = []
    for rank in DRIVER_RANKS:
        name, impact = _name_and_impact(F.get("strongest", rank - 1), features)
        driver_cols += [
            name.alias(f"shap_{rank}_name"),
            impact.alias(f"shap_{rank}_value"),
        ]
    return df.withColumn("strongest", top_indices).select(
        KEY,
        published(F.col(score_col)).alias("score"),
        segment(F.col(score_col)).alias("segment"),
        *driver_cols,
    )


def mean_attributions(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each feature's mean absolute attribution over the valid attribution arrays.

    The result is empty if no array is valid.
    """
    # A filter would make Spark compute attributions twice when they come straight from a model.
    valid_attributions = F.when(
        has_valid_attributions(F.col("attributions"), len(features)),
        F.col("attributions"),
    )
    return (
        df.select(F.posexplode(valid_attributions).alias("position", "attribution"))
        .groupBy("position")
        .agg(F.avg(F.abs("attribution")).alias("mean_abs_shap"))
        .select(
            F.get(F.lit(list(features)), "position").alias("feature"), "mean_abs_shap"
        )
    )


def global_importance(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rank and sort all features by mean absolute attribution."""
    return top_features(mean_attributions(df, features), len(features))


def top_features(importance: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most important features, ranked and sorted. Ties are broken by name."""
    top_df = importance.orderBy(F.desc("mean_abs_shap"), "feature").limit(top_n)
    entry = F.struct(-F.col("mean_abs_shap"), "feature", "mean_abs_shap")
    ranked = top_df.agg(
        F.posexplode(F.sort_array(F.collect_list(entry))).alias("place", "entry")
    )
    return ranked.select(
        "entry.feature",
        "entry.mean_abs_shap",
        (F.col("place") + 1).alias("importance_rank"),
    )


def _name_and_impact(
    feature_idx: Column, features: Sequence[str]
) -> tuple[Column, Column]:
    return F.get(F.lit(list(features)), feature_idx), published(
        F.get("attributions", feature_idx)
    )
