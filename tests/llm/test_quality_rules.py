"""Tests for document quality rules and host-level blocking."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_named_sql,
    documents,
    create_edge_case_documents,
    generate_text,
)
from uptake.llm import quality_rules, shrinkage
from uptake.llm.quality_rules import evaluate_documents, compute_text_metrics
from uptake.llm.queries import host_quality_rules
from uptake.sources.tables import read_table


def test_text_metrics_match_hand_computed_values(spark):
    texts = ["a b c d a b c", "x x x x", "é#\n \né#\n \né# \né#", "a b a b", None]
    metrics_df = compute_text_metrics(
        documents(spark, enumerate(texts)), F.col("source")
    )
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert list(map(tuple, metrics_df.orderBy("doc_id").select(columns).collect())) == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (4, 8, 4, 2, 4),
        (4, 4, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("hash_bits", [64 - quality_rules.START_BITS, 2])
def test_edge_case_texts_match_sql_despite_hash_collisions(
    spark, monkeypatch, hash_bits
):
    monkeypatch.setattr(quality_rules, "START_BITS", 64 - hash_bits)
    docs = documents(spark, enumerate(row[1] for row in EDGE_CASE_ROWS))
    evaluated_df = evaluate_documents(docs, F.col("source"))
    assert_matches_named_sql(evaluated_df, "host_quality_rules", documents=docs)


def test_sample_matches_sql_and_keeps_high_quality_documents(spark, sample):
    evaluated_df = host_quality_rules(spark, sample)
    docs = read_table(spark, sample, "documents")
    assert_matches_named_sql(evaluated_df, "host_quality_rules", documents=docs)
    labelled_df = evaluated_df.filter("NOT base_failed").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.2


def test_blocks_only_hosts_with_many_failures(spark):
    host_counts = {"farm": (45, 50), "new": (2, 3), None: (9, 10)}
    host_counts |= {f"site{i}": (i % 4, 20) for i in range(30)}
    rows = [
        (None, "short" if i < num_failed else generate_text(i, 60), "en", host)
        for host, (num_failed, num_docs) in host_counts.items()
        for i in range(num_docs)
    ]
    passed_df = evaluate_documents(documents(spark, rows), F.col("source")).filter(
        "NOT rule_failed"
    )
    by_host = {row.host: row for row in passed_df.collect()}

    assert {host for host, row in by_host.items() if not row.kept} == {"farm"}
    assert 0.5 < by_host["farm"].host_failure_rate < 0.9
    assert 0.14 < by_host["new"].host_failure_rate < 0.5
    assert by_host[None].host_failure_rate is None


@pytest.mark.parametrize("strength", [5, 40])
def test_prior_estimate_recovers_beta_parameters(spark, strength):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 3_000)
    hits = rng.binomial(sizes, rng.beta(0.2 * strength, 0.8 * strength, len(sizes)))
    groups_df = create_df(
        spark, "size bigint, hits bigint", *zip(sizes.tolist(), hits.tolist())
    )
    rate = shrinkage.overall_rate(groups_df)
    assert rate == pytest.approx(0.2, abs=0.01)
    assert shrinkage.estimate_prior_strength(groups_df, F.lit(rate)) == pytest.approx(
        strength, rel=0.15
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    evaluated_rows = evaluate_documents(docs, F.col("source")).collect()
    assert len(evaluated_rows) == len(EDGE_CASE_ROWS) and None not in {
        row.kept for row in evaluated_rows
    }
    assert [row.kept for row in evaluated_rows if row.doc_id == 8] == [True, True]
    assert evaluate_documents(docs.limit(0), F.col("source")).collect() == []


def test_text_metrics_tokenize_once_without_python_udfs_or_shuffle(spark, sample):
    plan = get_physical_plan(
        compute_text_metrics(read_table(spark, sample, "documents"), F.col("source"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("array_remove(split(") == plan.count("xxhash64(") == 1
    # Expect two sorts: one for the hashes and one for the windows that share a hash.
    assert (plan.count("sort_array("), plan.count("sort_array(transform(filter(")) == (
        2,
        1,
    )
