"""Model evaluation: ranking metrics, calibration and release gates.

Most functions take `predictions`: a DataFrame with a grouping column, a valid `score` and a 0/1
`outcome`. Rows are aggregated by score before sorting, so tied scores add no sort cost.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.features import KEY
from uptake.functions.numbers import published
from uptake.functions.scores import is_probability, invalid_score_reason
from uptake.operators.ordering import quantiles, with_rank, with_running_totals
from uptake.operators.reshape import (
    explode_records,
    constant_rows,
    concat_columns,
    union_all,
)

# The logistic baseline and the boosted trees. Their scores are in columns named `<model>_score`.
MODELS = ("lr", "gbt")

# Release gate thresholds for the GBT's ROC-AUC and the gap between mean score and positive rate.
MIN_AUC = 0.65
MAX_CALIBRATION_GAP = 0.10

_COUNTS = ("positives", "negatives")


def filter_evaluable_rows(
    rows: DataFrame, label: str, models: Sequence[str] = MODELS
) -> DataFrame:
    """Keep rows with a 0/1 label and a valid score from every model."""
    rows = rows.filter(F.col(label).isin(0, 1))
    for model in models:
        rows = rows.filter(is_probability(F.col(f"{model}_score")))
    return rows


def unpivot_predictions(rows: DataFrame, label: str) -> DataFrame:
    """Unpivot the per-model score columns into rows of `model`, `score` and `outcome`."""
    scores = explode_records(
        {"model": model, "score": F.col(f"{model}_score")} for model in MODELS
    )
    return rows.select(scores, F.col(label).alias("outcome"))


def threshold_curve(predictions: DataFrame, group_col: str = "model") -> DataFrame:
    """Compute ROC and precision-recall curves with each distinct score as an inclusive cutoff."""
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    return _thresholds(predictions, group_col).select(
        group_col,
        F.col("score").alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        F.try_divide(tp, tp + fp).alias("precision_rate"),
        F.try_divide(tp, "total_positives").alias("recall_rate"),
        F.try_divide(fp, "total_negatives").alias("false_positive_rate"),
    )


def ranking_metrics(
    predictions: DataFrame, group_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ROC-AUC, average precision, counts, rates and calibration gap per group.

    ROC-AUC and average precision are null if a class is absent. Every group in `groups` gets a row,
    even if it has no predictions.
    """
    return _aggregate_ranking_metrics(
        _thresholds(predictions, group_col), group_col, groups
    )


def model_metrics(rows: DataFrame, label: str) -> DataFrame:
    """Compute `ranking_metrics` for both models on the same rows."""
    predictions = unpivot_predictions(filter_evaluable_rows(rows, label), label)
    return ranking_metrics(predictions, "model", MODELS)


def estimate_model_metrics(rows: DataFrame, label: str, bins: int = 2_000) -> DataFrame:
    """Estimate both models' ROC-AUC and average precision from binned scores, without sorting rows.

    Bin edges are quantiles of the positive-class scores, and each edge gets its own bin. A bin thus
    holds either a single score, which is evaluated exactly, or at most about `1 / bins` of the
    positives. For any distribution, the error is below `1 / bins` for ROC-AUC and below
    `ln(rows) / bins` for average precision.
    """
    df = filter_evaluable_rows(rows, label)
    score_cols = [f"{model}_score" for model in MODELS]
    edges_df = df.filter(F.col(label) == 1).agg(
        *[quantiles(c, bins).alias(c) for c in score_cols]
    )
    splits = [
        sorted(
            {
                -math.inf,
                *edges,
                *[math.nextafter(edge, math.inf) for edge in edges],
                math.inf,
            }
        )
        for edges in (model_edges or [0.0] for model_edges in edges_df.first())
    ]
    bin_cols = [f"{model}_bin" for model in MODELS]
    binned = Bucketizer(
        splitsArray=splits, inputCols=score_cols, outputCols=bin_cols
    ).transform(df)
    # Bin indices are monotonic in the scores, so they can replace them for ranking.
    predictions = unpivot_predictions(
        binned.select(*bin_cols, label).toDF(*score_cols, label), label
    )

    score_window = Window.partitionBy("model").orderBy(F.desc("score"))
    thresholds = _score_counts(predictions, "model").withColumns(
        {f"running_{name}": F.sum(name).over(score_window) for name in _COUNTS}
    )
    return _aggregate_ranking_metrics(thresholds, "model", MODELS).select(
        "model", *_COUNTS, "auc_roc", "pr_auc"
    )


def calibration_curve(
    predictions: DataFrame, group_col: str = "model", buckets: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate in equal-width score buckets."""
    return _score_buckets(predictions, group_col, buckets).drop("positives")


def validation_report(
    rows: DataFrame, label: str, metrics: DataFrame, buckets: int = 10
) -> DataFrame:
    """Join both models' calibration curves, including empty buckets, to their `model_metrics`.

    `trees_win_pr_auc` defaults to false when the metric is undefined.
    """
    predictions = unpivot_predictions(filter_evaluable_rows(rows, label), label)
    curve_df = _score_buckets(predictions, "model", buckets)
    gbt_beats_lr = metrics.agg(
        _model_metric("gbt", "pr_auc") > _model_metric("lr", "pr_auc")
    ).scalar()
    bucket_no = F.explode(F.sequence(F.lit(1), F.lit(buckets))).alias("bucket_no")
    return (
        metrics.select("model", "auc_roc", "pr_auc", bucket_no)
        .join(curve_df, ["model", "bucket_no"], "left")
        .select(
            *curve_df.columns,
            "auc_roc",
            "pr_auc",
            gbt_beats_lr.alias("trees_win_pr_auc"),
        )
        .fillna({"accounts": 0, "positives": 0, "trees_win_pr_auc": False})
        .orderBy("model", "bucket_no")
    )


def gains_table(rows: DataFrame, score: str, label: str) -> DataFrame:
    """Compute cumulative gains and lift for the top 10, 20, ..., 100 percent of accounts by score.

    `captured` is the audience's share of all positives, and `lift` is its positive rate divided by
    the overall rate. Audience sizes are rounded up, and ties are broken by account id, as in the
    targeting list.
    """
    ranked_df = with_rank(rows.select(KEY, score, label), [F.desc(score), KEY], "rank")
    positives = F.count_if(F.col(label) == 1)
    total_accounts, total_positives = map(
        F.lit, ranked_df.agg(F.count("*"), positives).first()
    )
    decile = (
        F.floor(F.try_divide((F.col("rank") - 1) * 10, total_accounts)).cast("int") + 1
    )
    deciles_df = ranked_df.groupBy(decile.alias("tenth")).agg(
        F.count("*").alias("accounts"),
        positives.alias("positives"),
        F.min(score).alias(score),
    )
    # Audiences are cumulative, so each decile counts toward its own and all larger ones.
    top_percent = F.explode(F.sequence(F.col("tenth") * 10, F.lit(100), F.lit(10)))
    capture_rate = F.try_divide(F.sum("positives"), total_positives)
    return (
        deciles_df.withColumn("top_percent", top_percent)
        .groupBy("top_percent")
        .agg(
            F.sum("accounts").alias("audience"),
            F.min(score).alias("min_score"),
            F.sum("positives").alias("takers"),
            capture_rate.alias("captured"),
            (capture_rate * total_accounts / F.sum("accounts")).alias("lift"),
        )
    )


def invalid_scores(rows: DataFrame) -> DataFrame:
    """Return each account and model with an invalid probability, with the reason in `problem`."""
    reasons = explode_records(
        {"model": model, "problem": invalid_score_reason(F.col(f"{model}_score"))}
        for model in MODELS
    )
    return rows.select(KEY, reasons).filter(F.col("problem").isNotNull())


def published_metrics(metrics: DataFrame) -> DataFrame:
    """Pivot `model_metrics` into a single row of four rounded metrics for publishing."""
    return metrics.agg(
        *[
            published(_model_metric(model, metric)).alias(f"{model}_{metric}")
            for model in MODELS
            for metric in ("auc_roc", "pr_auc")
        ]
    )


def model_gates(
    scored_df: DataFrame,
    metrics: DataFrame,
    min_auc: float = MIN_AUC,
    max_gap: float = MAX_CALIBRATION_GAP,
) -> DataFrame:
    """Evaluate the five release gates on every `gbt_score` and the holdout `model_metrics`.

    An undefined metric fails its gate.
    """
    invalid_reason = invalid_score_reason(F.col("gbt_score"))
    stats_df = concat_columns(
        scored_df.agg(
            F.count(invalid_reason).alias("invalid"),
            F.count_if(invalid_reason.isin("missing", "nan")).alias("absent"),
        ),
        metrics.agg(
            _model_metric("gbt", "auc_roc").alias("auc"),
            _model_metric("lr", "auc_roc").alias("baseline_auc"),
            _model_metric("gbt", "calibration_gap").alias("gap"),
        ),
    )
    invalid_count, missing_count, auc, baseline_auc, gap = map(F.col, stats_df.columns)
    gates = (
        ("scores_in_range", invalid_count, 0.0, invalid_count == 0),
        ("scores_present", missing_count, 0.0, missing_count == 0),
        ("beats_baseline", auc, baseline_auc, auc > baseline_auc),
        ("minimum_auc", auc, min_auc, auc > min_auc),
        ("calibration_gap", gap, max_gap, gap < max_gap),
    )
    columns = ("gate", "observed", "bound", "passed")
    return stats_df.select(
        explode_records(dict(zip(columns, gate)) for gate in gates)
    ).fillna(False)


def _score_buckets(predictions: DataFrame, group_col: str, buckets: int) -> DataFrame:
    bucket = F.least(F.floor(F.col("score") * buckets) + 1, F.lit(buckets)).cast("int")
    return predictions.groupBy(group_col, bucket.alias("bucket_no")).agg(
        F.count("*").alias("accounts"),
        F.count_if(F.col("outcome") == 1).alias("positives"),
        F.avg("score").alias("mean_score"),
        F.avg("outcome").alias("observed_rate"),
    )


def _score_counts(predictions: DataFrame, group_col: str) -> DataFrame:
    return predictions.groupBy(group_col, "score").agg(
        F.count_if(F.col("outcome") == 1).alias("positives"),
        F.count_if(F.col("outcome") == 0).alias("negatives"),
    )


def _thresholds(predictions: DataFrame, group_col: str) -> DataFrame:
    return with_running_totals(
        _score_counts(predictions, group_col), "score", _COUNTS, [group_col]
    )


def _aggregate_ranking_metrics(
    thresholds: DataFrame, group_col: str, groups: Sequence[str]
) -> DataFrame:
    if groups:
        groups_df = constant_rows(
            thresholds.sparkSession, [[g] for g in groups], f"{group_col} string"
        )
        thresholds = union_all([thresholds, groups_df])
    positives = F.col("positives")
    negatives = F.col("negatives")
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    totals_df = thresholds.groupBy(group_col).agg(
        F.zeroifnull(F.sum(positives)).alias("positives"),
        F.zeroifnull(F.sum(negatives)).alias("negatives"),
        # Count concordant pairs (positive scored above negative); tied pairs count as half.
        F.sum(negatives * (tp - positives / 2)).alias("pairs_won"),
        F.sum(positives * (tp / (tp + fp))).alias("precisions"),
        F.sum(F.col("score") * (positives + negatives)).alias("scores"),
    )
    accounts = positives + negatives
    mean_score = F.try_divide("scores", accounts)
    positive_rate = F.try_divide(positives, accounts)
    return totals_df.select(
        group_col,
        accounts.alias("accounts"),
        *_COUNTS,
        F.try_divide("pairs_won", positives.cast("double") * negatives).alias(
            "auc_roc"
        ),
        F.when(negatives > 0, F.try_divide("precisions", positives)).alias("pr_auc"),
        mean_score.alias("mean_score"),
        positive_rate.alias("positive_rate"),
        F.abs(mean_score - positive_rate).alias("calibration_gap"),
    )


def _model_metric(model: str, metric: str) -> Column:
    return F.max(F.when(F.col("model") == model, F.col(metric)))
