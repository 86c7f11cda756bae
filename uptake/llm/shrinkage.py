"""Empirical Bayes shrinkage with beta priors, to smooth the rates of groups with few documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds on the prior strength, in pseudo-counts. The lower bound matches a uniform prior.
WEAKEST, STRONGEST = 2.0, 10_000.0


def overall_rate(groups: DataFrame) -> float:
    """Return total `hits` over total `size`, smoothed by a 0.5 pseudo-count to avoid 0 and 1."""
    hits, size = groups.agg(F.sum("hits"), F.sum("size")).first()
    return (float(hits or 0) + 0.5) / ((size or 0) + 1)


def estimate_prior_strength(groups: DataFrame, prior_mean: Column) -> float:
    """Estimate the prior's effective sample size by the method of moments.

    Each group has `hits` out of `size` documents and a prior with mean `prior_mean`.
    The more overdispersed the group rates are, the weaker the prior.
    """
    size = F.col("size")
    variance = prior_mean * (1 - prior_mean)
    excess_variance, max_excess_variance = groups.agg(
        F.sum((F.col("hits") - size * prior_mean) ** 2 / size - variance),
        F.sum((size - 1) * variance),
    ).first()
    if not max_excess_variance or excess_variance <= 0:
        return STRONGEST
    # Round to remove floating-point noise from the order in which partial sums are merged.
    return round(
        min(max(max_excess_variance / excess_variance - 1, WEAKEST), STRONGEST), 4
    )


def posterior_mean_rate(
    hits: Column, size: Column, prior_mean: Column, prior_strength: float
) -> Column:
    """Return the posterior mean of a group's rate."""
    return (hits + prior_strength * prior_mean) / (size + prior_strength)
