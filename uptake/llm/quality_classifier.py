"""Document quality classification from text and site priors, using hierarchical empirical Bayes.

A text model predicts each document's probability of being high quality. The probabilities are
summed per path and per host. Host means are shrunk towards the corpus mean, and path means towards
their host's, with prior strengths estimated from the sums. The path posterior serves as the
document's prior and is combined with its text evidence in log-odds space. Sparse sites stay close
to the global prior, while large sites are dominated by their own data.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.scores import sigmoid
from uptake.llm.documents import (
    KEY,
    document_key,
    site_key,
    text_bytes,
    exclude_documents,
)
from uptake.llm.shrinkage import (
    overall_rate,
    estimate_prior_strength,
    posterior_mean_rate,
)
from uptake.llm.text_model import (
    FEATURE_COUNT,
    TextModel,
    fit_text_model,
    text_features,
)
from uptake.llm.workers import materialize_text_step
from uptake.operators.skew import left_join_lookup
from uptake.workspace import stored


class ClassifierSettings(NamedTuple):
    """Training sample size and rejection threshold for the quality classifier.

    The model is trained on at most `max_training_rows` labelled documents, sampled by hash.
    All other steps use every document. Documents with `quality` below `min_quality` are rejected.
    """

    max_training_rows: int = 50_000
    min_quality: float = 0.5


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Return text, host and path scores, overall `quality` and a `kept` flag for each input row.

    `labels` has `doc_id` and `quality` (1 or 0) for a subset of documents. Other values are
    ignored, and conflicting labels resolve to 0. Unless both classes are present, every document
    is kept. Null text is treated as empty. Null hosts and null paths form their own groups, and
    duplicate rows are counted separately.
    """
    return _score_documents(docs, labels, host, path, settings).drop(*KEY)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Drop documents with any row rejected by `classify_documents`, preserving all columns."""
    rejected = _score_documents(docs, labels, host, path, settings).filter(
        ~F.col("kept")
    )
    return exclude_documents(docs, stored(rejected.select(*KEY)))


def _score_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    settings: ClassifierSettings,
) -> DataFrame:
    site_columns = [
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
    ]
    texts = docs.select(
        *document_key(), "doc_id", *site_columns, text_bytes().alias("data")
    )
    features = text_features(F.col("data"))
    featurized = materialize_text_step(
        texts.withColumn("features", features).drop("data")
    )
    model = _fit(featurized, labels, settings.max_training_rows)

    # Cast to decimal so the probability sums do not depend on aggregation order.
    probability = sigmoid(F.col("evidence") + _log_odds(F.lit(model.good_share))).cast(
        "decimal(8,6)"
    )
    scored = featurized.withColumn(
        "evidence", model.evidence(F.col("features"))
    ).withColumns(
        {
            "chance": probability,
            "host_key": site_key("host"),
            "path_key": site_key("host", "path"),
        }
    )
    with_posteriors = with_site_posteriors(scored.drop("features"))
    quality = sigmoid(F.col("evidence") + _log_odds(F.col("path_quality")))
    return with_posteriors.select(
        *KEY,
        "doc_id",
        "host",
        "path",
        F.col("chance").cast("double").alias("text_quality"),
        "host_quality",
        "path_quality",
        quality.alias("quality"),
        (F.round(quality, 9) >= settings.min_quality).alias("kept"),
    )


def with_site_posteriors(scored: DataFrame) -> DataFrame:
    """Add `host_quality` and `path_quality`, computed from `chance`, `host_key` and `path_key`.

    Both are leave-one-out estimates, to avoid double-counting a row's own evidence.
    """
    size, hits = F.col("size"), F.col("hits")
    path_stats = stored(
        scored.groupBy("host_key", "path_key").agg(
            F.count("*").alias("size"), F.sum("chance").alias("hits")
        )
    )
    host_stats = stored(
        path_stats.groupBy("host_key")
        .sum("size", "hits")
        .toDF("host_key", "size", "hits")
    )
    global_mean = F.lit(overall_rate(host_stats))
    host_strength = estimate_prior_strength(host_stats, global_mean)

    def host_posterior_excluding(
        excluded_hits: Column, excluded_size: Column
    ) -> Column:
        remaining_totals = (
            F.col("host_hits") - excluded_hits,
            F.col("host_size") - excluded_size,
        )
        return posterior_mean_rate(*remaining_totals, global_mean, host_strength)

    site_stats = stored(
        left_join_lookup(
            path_stats,
            host_stats.toDF("host_key", "host_size", "host_hits"),
            "host_key",
            "path_key",
        )
    ).drop("host_key")
    # A path's prior comes from the other paths of its host.
    path_prior = host_posterior_excluding(hits, size)
    path_strength = estimate_prior_strength(site_stats, path_prior)

    probability = F.col("chance")
    return left_join_lookup(scored, site_stats, "path_key", "chance").select(
        *scored.columns,
        host_posterior_excluding(probability, F.lit(1)).alias("host_quality"),
        posterior_mean_rate(
            hits - probability, size - 1, path_prior, path_strength
        ).alias("path_quality"),
    )


def _fit(featurized: DataFrame, labels: DataFrame, max_rows: int) -> TextModel:
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    labelled = featurized.join(valid_labels, "doc_id")
    # Downsample before the limit so each task does not send `max_rows` rows to the final merge.
    hash_bucket = F.pmod(F.xxhash64(*KEY), F.lit(max(labelled.count(), 1)))
    sample = (
        labelled.filter(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, *KEY)
        .limit(max_rows)
        .select("features", "label")
        .toArrow()
    )
    features = np.array(sample["features"].to_pylist(), float).reshape(
        -1, FEATURE_COUNT
    )
    return fit_text_model(features, sample["label"].to_numpy() == 1)


def _log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))
