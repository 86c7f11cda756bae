"""The training pipeline, from the mart to calibrated scores, attributions and release gates."""

from functools import cached_property, partial

from pyspark.sql import DataFrame

from uptake.features import KEY, LABEL
from uptake.operators import evaluation, learners, preparation, scoring
from uptake.operators.calibration import fit_platt
from uptake.operators.learners import BoostingSettings
from uptake.operators.preparation import filter_split
from uptake.operators.scoring_model import ScoringModel
from uptake.operators.trees import TreeEnsemble
from uptake.session import run_concurrently
from uptake.workspace import checkpointed


class TrainingRun:
    """A training run on one train/cal/test split of a mart. Each step is lazy and runs once.

    Both models are fitted on the train split and the calibration on the cal split; the test split
    is used only for evaluation. Imputation medians use all rows but don't depend on the label.
    """

    def __init__(
        self, mart: DataFrame, settings: BoostingSettings = BoostingSettings()
    ):
        self._features = checkpointed(preparation.select_features(mart))
        self._settings = settings

    @cached_property
    def medians(self) -> dict[str, float | None]:
        """The exact median of each numeric feature."""
        return preparation.exact_medians(self._features)

    @cached_property
    def rows(self) -> DataFrame:
        """Every account with its imputed features, label and split assignment."""
        split_df = preparation.stratified_split(
            self._features, seed=self._settings.seed
        )
        return preparation.fill_nulls(split_df, self.medians)

    @cached_property
    def baseline(self) -> learners.Baseline:
        """The logistic regression baseline that the boosted trees must outperform."""
        return learners.fit_baseline(filter_split(self.rows, "train"))

    @cached_property
    def trees(self) -> TreeEnsemble:
        """The uncalibrated gradient-boosted trees."""
        return learners.fit_boosted(filter_split(self.rows, "train"), self._settings)

    @cached_property
    def model(self) -> ScoringModel:
        """The Platt-calibrated trees. Calibration is constant if all cal rows score the same."""
        fit = fit_platt(
            self.trees.score(filter_split(self.rows, "cal")), "raw_score", LABEL
        )
        calibration = fit.flat if fit.calibration.slope is None else fit.calibration
        return ScoringModel(self.medians, self.trees, calibration)

    @cached_property
    def test_scores(self) -> DataFrame:
        """Both models' scores and the label for each test row."""
        test_df = filter_split(self.rows, "test")
        # Each fit is a long sequence of short Spark jobs, so running both at once cuts idle time.
        run_concurrently(
            test_df.sparkSession, partial(getattr, self), ["baseline", "model"]
        )
        scored_df = self.model.score(self.baseline.score(test_df, "lr_score"))
        return checkpointed(scored_df.select("lr_score", "gbt_score", LABEL))

    @cached_property
    def metrics(self) -> DataFrame:
        """Both models' evaluation metrics on the test split."""
        return checkpointed(evaluation.model_metrics(self.test_scores, LABEL))

    @cached_property
    def validation(self) -> DataFrame:
        """Both models' calibration curves and ranking metrics on the test split."""
        return evaluation.validation_report(self.test_scores, LABEL, self.metrics)

    @cached_property
    def explained(self) -> DataFrame:
        """Calibrated scores and feature attributions for all accounts, including training rows."""
        return checkpointed(
            self.model.score(self.rows).select(KEY, "gbt_score", "attributions")
        )

    @cached_property
    def scored_accounts(self) -> DataFrame:
        """Every account's score, segment and drivers in the published format."""
        return scoring.scored_accounts(self.explained, "gbt_score")

    @cached_property
    def gates(self) -> DataFrame:
        """The results of the five release gates."""
        return evaluation.model_gates(self.explained, self.metrics)
