"""Tests for the text quality model and site posteriors. Low-quality text is synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_other_columns_intact,
    documents,
    create_edge_case_documents,
    generate_text,
)
from uptake.llm import quality_classifier
from uptake.llm.quality_classifier import (
    ClassifierSettings,
    classify_documents,
    drop_low_quality,
)
from uptake.llm.queries import document_site_columns
from uptake.llm.text_model import fit_text_model
from uptake.sources.tables import read_table

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed):
    return generate_text(seed, 80).upper().replace(" ", "$$$ ")


def test_newton_solver_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(3, [1, 10], (20_000, 2))
    is_good = rng.random(20_000) < 1 / (1 + np.exp(4 - features @ [2, -0.1]))
    model = fit_text_model(features, is_good)
    assert model.weights == pytest.approx((2, -0.1), rel=0.06)
    prior_log_odds = np.log(model.good_share / (1 - model.good_share))
    assert model.bias + prior_log_odds == pytest.approx(-4, rel=0.06)


def test_holdout_accuracy_with_capped_training_rows(spark, sample, monkeypatch):
    training_sizes = []

    def fit_spy(features, is_good):
        training_sizes.append(len(features))
        return fit_text_model(features, is_good)

    monkeypatch.setattr(quality_classifier, "fit_text_model", fit_spy)
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    train_labels = labels.filter("doc_id % 2 = 0")
    settings = ClassifierSettings(max_training_rows=150)
    classified_df = classify_documents(
        docs, train_labels, **document_site_columns(), settings=settings
    )
    holdout_df = classified_df.select("doc_id", "kept").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        holdout_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert training_sizes == [150] and classified_df.count() == docs.count()
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15


def test_score_depends_on_host_and_path_and_falls_back_to_corpus_prior(spark):
    bad_counts = {
        ("good", "a"): 0,
        ("good", "b"): 1,
        ("bad", "a"): 39,
        ("bad", "b"): 40,
    }
    bad_counts |= {("mixed", "blog"): 2, ("mixed", "ads"): 38}
    labelled_rows = [
        (
            generate_low_quality_text(n) if n < num_bad else generate_text(n, 80),
            path,
            host,
            int(n >= num_bad),
        )
        for (host, path), num_bad in bad_counts.items()
        for n in range(40)
    ]
    test_sites = [*bad_counts, ("bad", "new"), ("lone", "a")]
    rows = [(n, *row[:3]) for n, row in enumerate(labelled_rows)]
    rows += [(None, generate_text(99, 80), path, host) for host, path in test_sites]
    labels = create_df(
        spark, LABEL_SCHEMA, *[(n, row[3]) for n, row in enumerate(labelled_rows)]
    )
    classified_df = classify_documents(
        documents(spark, rows), labels, **document_site_columns()
    )

    by_site = {
        (row.host, row.path): row
        for row in classified_df.filter("doc_id IS NULL").collect()
    }
    expected_order = [
        ("bad", "b"),
        ("mixed", "ads"),
        ("lone", "a"),
        ("mixed", "blog"),
        ("good", "a"),
    ]
    assert (
        sorted(expected_order, key=lambda site: by_site[site].quality) == expected_order
    )
    assert by_site["lone", "a"].path_quality == pytest.approx(128 / 248, abs=0.01)
    assert by_site["bad", "new"].path_quality == pytest.approx(
        by_site["bad", "new"].host_quality
    )
    assert by_site["bad", "new"].host_quality < 0.1


def test_handles_edge_case_rows_and_labels(spark):
    edge_case_labels = [(-(2**63), 0), (2**63 - 1, 0), (2**63 - 1, 1), (12, 0)]
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        *edge_case_labels,
        *[(n, 1) for n in (1, 2, 8, 8, 9, 13)],
        (None, 0),
        (6, 7),
    )
    filtered_rows = drop_low_quality(
        create_edge_case_documents(spark), labels, **document_site_columns()
    ).collect()
    ids = [row.doc_id for row in filtered_rows]
    assert -(2**63) not in ids and ids.count(8) == ids.count(None) == 2
    assert_other_columns_intact(filtered_rows)


def test_empty_labels_keep_all_rows_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels = create_df(spark, LABEL_SCHEMA)
    assert_same_rows(
        drop_low_quality(docs, labels, **document_site_columns()), EDGE_CASE_ROWS
    )
    assert (
        classify_documents(docs.limit(0), labels, **document_site_columns()).collect()
        == []
    )
