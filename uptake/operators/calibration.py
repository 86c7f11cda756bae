"""Platt scaling: fit a sigmoid that maps a frozen model's scores to calibrated probabilities."""

import math
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.scores import sigmoid
from uptake.workspace import checkpointed


class Calibration(NamedTuple):
    """Slope and intercept of the sigmoid that maps a score to a probability."""

    slope: float | None
    intercept: float | None

    def apply(self, score: Column) -> Column:
        """Return the calibrated probability, or null if the calibration is undefined."""
        return sigmoid(F.lit(self.slope) * score + F.lit(self.intercept))


class PlattFit(NamedTuple):
    """A fitted calibration and the class counts of its training data."""

    positives: int
    negatives: int
    calibration: Calibration

    @property
    def targets(self) -> tuple[float, float]:
        """Positive and negative targets, smoothed away from 1 and 0 to keep coefficients finite."""
        return (self.positives + 1) / (self.positives + 2), 1 / (self.negatives + 2)

    @property
    def flat(self) -> Calibration:
        """The best intercept-only calibration."""
        pos_target, neg_target = self.targets
        total = self.positives + self.negatives
        rate = (
            (self.positives * pos_target + self.negatives * neg_target) / total
            if total
            else 0.5
        )
        return Calibration(0.0, math.log(rate / (1 - rate)))


def fit_platt(df: DataFrame, score_col: str, label_col: str) -> PlattFit:
    """Fit the slope and intercept on valid scores and 0/1 labels (Platt, 1999).

    Both are None if there are fewer than two distinct scores.
    """
    train_df = checkpointed(df.select(score_col, label_col))
    is_positive = F.col(label_col) == 1
    positives, negatives, min_score, max_score = train_df.agg(
        F.count_if(is_positive),
        F.count_if(~is_positive),
        F.min(score_col),
        F.max(score_col),
    ).first()
    fit = PlattFit(positives, negatives, Calibration(None, None))
    if min_score == max_score:
        return fit
    if not (positives and negatives):
        return fit._replace(calibration=fit.flat)

    # Min-max scale the scores to [0, 1] to keep the fit well conditioned.
    scaled_score = (F.col(score_col) - min_score) / (max_score - min_score)
    positive_target, negative_target = fit.targets
    model = GeneralizedLinearRegression(family="binomial", maxIter=100, tol=1e-7).fit(
        train_df.select(
            array_to_vector(F.array(scaled_score)).alias("features"),
            F.when(is_positive, positive_target)
            .otherwise(negative_target)
            .alias("label"),
        )
    )
    slope = float(model.coefficients[0]) / (max_score - min_score)
    return fit._replace(
        calibration=Calibration(slope, model.intercept - slope * min_score)
    )
