"""Jobs that score the current mart with a stored model, without retraining.

Where a job accepts `model`, it is the model folder published by training. If omitted, the trees
are read from the `tree_node` table in `source` and calibrated with `slope` and `intercept`, and
missing values are imputed with the mart's own medians.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.errors import ChecksFailed
from uptake.features import KEY
from uptake.functions.scores import is_probability
from uptake.operators import drift, offers, preparation, scoring, targeting
from uptake.operators.calibration import Calibration
from uptake.operators.scoring_model import ScoringModel
from uptake.plans.preparation import feature_matrix
from uptake.plans.upkeep import merge_ledger_deliveries
from uptake.session import run_concurrently
from uptake.sources import exports
from uptake.sources.models import (
    MODEL_FOLDER,
    has_model,
    read_model,
    read_trees,
    write_model,
)
from uptake.sources.tables import LEDGER_FEED, read_raw_tables, read_table
from uptake.warehouse import Warehouse
from uptake.workspace import checkpointed, output_folder

# Default Platt scaling parameters for trees supplied without a calibration.
SLOPE = 6.0
INTERCEPT = -3.0


def score_with_stored_trees(spark: SparkSession, source: str) -> DataFrame:
    """Compute each mart account's log-odds and uncalibrated probability with the stored trees."""
    scored_df = read_trees(spark, source).score(feature_matrix(spark, source))
    return scored_df.select(KEY, "log_odds", "raw_score")


def explain_with_stored_trees(spark: SparkSession, source: str) -> DataFrame:
    """Compute each mart account's log-odds and exact SHAP values with the stored trees."""
    trees = read_trees(spark, source)
    attributions_df = trees.explain(trees.score(feature_matrix(spark, source)))
    return attributions_df.select(KEY, "log_odds", "base_value", "attributions")


def stored_model_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank all features by mean absolute SHAP value for the stored trees on the current mart."""
    attributions_df = read_trees(spark, source).explain(feature_matrix(spark, source))
    return scoring.global_importance(attributions_df)


def rescore_accounts(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    model: str | None = None,
    slope: float = SLOPE,
    intercept: float = INTERCEPT,
) -> DataFrame:
    """Rescore every mart account and publish its score, segment and top three drivers.

    Raises `ChecksFailed` and writes nothing if any score is missing or outside [0, 1].
    """
    features, scorer = _prepare_features_and_model(
        spark, source, model, Calibration(slope, intercept)
    )
    return _publish_scores(features, scorer, output_folder(spark, dest))


def score_stored_mart(
    spark: SparkSession, source: str, dest: str | None = None, model: str | None = None
) -> DataFrame:
    """Score the mart stored in `source` with a published model, and publish the scores.

    `model` defaults to the model in `dest` and is not modified. Missing values are imputed with
    the model's medians, and the mart does not need a label column.
    """
    dest = output_folder(spark, dest)
    scorer = read_model(spark, model or f"{dest}/{MODEL_FOLDER}")
    features = preparation.select_features(read_table(spark, source, "propensity_mart"))
    return _publish_scores(features, scorer, dest)


def rescore_with_published_model(
    spark: SparkSession, source: str, dest: str | None = None, model: str | None = None
) -> DataFrame:
    """Merge the delivered transactions and score the updated mart with the pre-merge model.

    `model` defaults to the model that `publish_supplied_model` writes to `dest`.
    """
    dest = output_folder(spark, dest)
    model = model or publish_supplied_model(spark, source, dest)
    _warehouse_after_deliveries(spark, source, dest).store(("propensity_mart",), dest)
    return score_stored_mart(spark, dest, dest, model)


def feature_drift(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    trained_on: str | None = None,
) -> DataFrame:
    """Merge the delivered transactions and measure each feature's drift since training.

    A model that relies on a `shifted` feature should be retrained. `trained_on` is the folder of
    the training mart; if omitted, the pre-merge mart is used as the baseline.
    """

    def load_features(snapshot: str) -> DataFrame:
        if snapshot == "later":
            mart = _warehouse_after_deliveries(spark, source, dest).propensity_mart
        elif trained_on:
            mart = read_table(spark, trained_on, "propensity_mart")
        else:
            mart = Warehouse(spark, source).propensity_mart
        return checkpointed(preparation.select_features(mart))

    return drift.feature_drift(
        **run_concurrently(spark, load_features, ["earlier", "later"])
    )


def offer_candidates(
    spark: SparkSession,
    source: str,
    min_score: float = targeting.HIGH_SCORE,
    model: str | None = None,
    slope: float = SLOPE,
    intercept: float = INTERCEPT,
) -> DataFrame:
    """Rank the eligible accounts that have no credit product yet and score at least `min_score`."""
    features, scorer = _prepare_features_and_model(
        spark, source, model, Calibration(slope, intercept)
    )
    return offers.candidates(
        features, Warehouse(spark, source).stage_flags, scorer, min_score
    )


def publish_supplied_model(
    spark: SparkSession, raw: str, dest: str, mart: DataFrame | None = None
) -> str:
    """Publish the `tree_node` trees in `raw` with its mart's medians, and return the model folder.

    An existing model in `dest` is not overwritten. Pass `mart` to avoid rebuilding it from `raw`.
    """
    model_dir = f"{dest}/{MODEL_FOLDER}"
    if not has_model(spark, model_dir):
        _, model = _prepare_features_and_model(
            spark, raw, None, Calibration(SLOPE, INTERCEPT), mart
        )
        write_model(spark, model, model_dir)
    return model_dir


def _warehouse_after_deliveries(
    spark: SparkSession, source: str, dest: str | None
) -> Warehouse:
    ledger = merge_ledger_deliveries(spark, source, dest)
    return Warehouse(
        spark, read_raw_tables(spark, source) | {LEDGER_FEED.table: ledger}
    )


def _publish_scores(features: DataFrame, model: ScoringModel, dest: str) -> DataFrame:
    scored_df = checkpointed(
        scoring.scored_accounts(model.score(features), "gbt_score")
    )
    if scored_df.filter(~is_probability(F.col("score"))).count():
        raise ChecksFailed(["scores_in_range"])
    return exports.SCORES.write(scored_df, dest)


def _prepare_features_and_model(
    spark: SparkSession,
    source: str,
    model: str | None,
    calibration: Calibration,
    mart: DataFrame | None = None,
) -> tuple[DataFrame, ScoringModel]:
    """Return the mart's features and the model used to score them."""
    mart = Warehouse(spark, source).propensity_mart if mart is None else mart
    features = preparation.select_features(mart)
    if model:
        return features, read_model(spark, model)
    features = checkpointed(features)
    medians = preparation.exact_medians(features)
    return features, ScoringModel(medians, read_trees(spark, source), calibration)
