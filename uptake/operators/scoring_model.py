"""The fitted artifacts needed for scoring, bundled so they are stored and applied together."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.operators.calibration import Calibration
from uptake.operators.preparation import fill_nulls
from uptake.operators.trees import TreeEnsemble


@dataclass(frozen=True)
class ScoringModel:
    """A tree ensemble with its imputation medians and probability calibration."""

    medians: dict[str, float | None]
    trees: TreeEnsemble
    calibration: Calibration

    def score(self, features: DataFrame) -> DataFrame:
        """Add `log_odds`, `raw_score`, the calibrated `gbt_score`, `base_value` and `attributions`.

        Attributions are by far the most expensive part; Spark computes them only if they are used.
        """
        scored = self.trees.explain(
            self.trees.score(fill_nulls(features, self.medians))
        )
        return scored.withColumn(
            "gbt_score", self.calibration.apply(F.col("raw_score"))
        )
