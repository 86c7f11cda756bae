"""Column expressions for scores, segments and feature attributions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from uptake.functions.numbers import PUBLISHED_DECIMAL_PLACES

SEGMENTS = ("High", "Medium", "Low")
# Inclusive upper bounds of the Low and Medium segments.
SEGMENT_THRESHOLDS = (0.40, 0.70)
# Scores slightly outside [0, 1] are still assigned a segment.
SEGMENT_RANGE = (-0.001, 1.001)

# Published scores are integer multiples of 1 / SCORE_STEPS.
SCORE_STEPS = 10**PUBLISHED_DECIMAL_PLACES


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def is_probability(score: Column) -> Column:
    """Check whether the score is in [0, 1]; false for null and NaN."""
    return score.isNotNull() & score.between(0, 1)


def invalid_score_reason(score: Column) -> Column:
    """Return the reason a score is not a valid probability, or null if it is valid."""
    return (
        F.when(score.isNull(), "missing")
        .when(F.isnan(score), "nan")
        .when(score < 0, "below_zero")
        .when(score > 1, "above_one")
    )


def segment(score: Column, cuts: Sequence[float] = SEGMENT_THRESHOLDS) -> Column:
    """Assign a segment to an unrounded score. Thresholds are inclusive upper bounds."""
    (lower_bound, upper_bound), (low_max, medium_max) = SEGMENT_RANGE, cuts
    name = (
        F.when(score <= low_max, "Low")
        .when(score <= medium_max, "Medium")
        .otherwise("High")
    )
    return F.when((score > lower_bound) & (score <= upper_bound), name)


def quantize_score(score: Column) -> Column:
    """Scale a published score to an integer for binning without floating-point error."""
    return F.rint(score * SCORE_STEPS).cast("int")


def has_valid_attributions(attributions: Column, num_features: int) -> Column:
    """Check whether the array contains exactly `num_features` finite values; never null."""
    # Without a match, `array_contains` returns null rather than false if the array contains a null.
    has_only_numbers = ~F.array_contains(attributions, math.nan)
    is_finite = (F.array_min(attributions) > -math.inf) & (
        F.array_max(attributions) < math.inf
    )
    return F.coalesce(
        (F.size(attributions) == num_features) & has_only_numbers & is_finite,
        F.lit(False),
    )


def top_attribution_indices(
    attributions: Column, num_features: int, top_k: int
) -> Column:
    """Return the zero-based indices of the `top_k` attributions by descending magnitude.

    Ties are broken in favour of the higher index. The result is null if the array is invalid.
    """
    entries = F.transform(
        attributions,
        lambda value, index: F.struct(F.abs(value), index.alias("position")),
    )
    top_entries = F.slice(F.sort_array(entries, asc=False), 1, top_k)
    return F.when(
        has_valid_attributions(attributions, num_features), top_entries["position"]
    )
