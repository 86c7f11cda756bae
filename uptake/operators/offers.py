"""Select offer candidates and track changes to the candidate list between cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.features import KEY
from uptake.functions.numbers import published
from uptake.operators import scoring, targeting
from uptake.operators.scoring_model import ScoringModel
from uptake.workspace import checkpointed


def candidates(
    features: DataFrame,
    flags: DataFrame,
    model: ScoringModel,
    min_score: float = targeting.HIGH_SCORE,
) -> DataFrame:
    """Rank eligible accounts that have no credit product yet and score at least `min_score`."""
    eligible = flags.filter(F.col("is_eligible") & ~F.col("is_adopted"))
    # Checkpoint to truncate the lineage. If the score filter is pushed down into the mart's plan,
    # the optimizer runs out of memory inferring constraints.
    scored = model.score(checkpointed(features.join(eligible, KEY, "left_semi")))
    # Ranking reads its input twice, and SHAP values are too expensive to recompute.
    targets = checkpointed(
        targeting.filter_targets(
            scoring.scored_accounts(scored, "gbt_score"), min_score=min_score
        ).select(KEY, "score", "segment", F.col("shap_1_name").alias("main_driver"))
    )
    return targeting.targeting_list(targets)


def standings(features: DataFrame, flags: DataFrame, model: ScoringModel) -> DataFrame:
    """Return every account's published `score`, left-joined with the other `candidates` columns."""
    scores = model.score(features).select(
        KEY, published(F.col("gbt_score")).alias("score")
    )
    return scores.join(candidates(features, flags, model).drop("score"), KEY, "left")


def list_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two `standings` snapshots and mark each candidate as added, withdrawn or kept."""
    was_listed = F.col("old_rank").isNotNull()
    is_listed = F.col("target_rank").isNotNull()
    change_type = (
        F.when(~was_listed, "added").when(~is_listed, "withdrawn").otherwise("kept")
    )
    return (
        previous.selectExpr(KEY, "score AS old_score", "target_rank AS old_rank")
        .join(current.withColumnRenamed("score", "new_score"), KEY, "full")
        .filter(was_listed | is_listed)
        .withColumn("list_change", change_type)
        .select(
            KEY, "list_change", "old_score", "new_score", "target_rank", "main_driver"
        )
    )
