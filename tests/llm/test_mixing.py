"""Tests for Pfair scheduling and the weighted source mixing built on it."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_other_columns_intact,
    documents,
    create_edge_case_documents,
)
from uptake.llm.mixing import (
    mix_sources,
    mix_documents,
    compute_temperature_weights,
    to_integer_weights,
)
from uptake.llm.pfair import find_backlog_minima, iter_pfair_slots
from uptake.llm.queries import mixed_sources
from uptake.session import session_settings
from uptake.workspace import stored


def create_corpus(spark, counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark, [(n, "x" * 9, "en", source) for n, source in enumerate(sources)]
    )


def assert_proportional_fairness(schedule, weights):
    counts = Counter()
    total_weight = sum(weights.values())
    for num_slots, source in enumerate(schedule, 1):
        counts[source] += 1
        assert all(
            abs(counts[s] - Fraction(num_slots * w, total_weight)) < 1
            for s, w in weights.items()
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_source_lag_stays_within_one_block(weights):
    source_weights = dict(enumerate(weights))
    schedule = [
        (slot, source)
        for source, *_, slot in iter_pfair_slots(weights, 0, sum(weights))
    ]
    assert [slot for slot, _ in schedule] == list(range(sum(weights)))
    assert_proportional_fairness([source for _, source in schedule] * 2, source_weights)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 999), min_size=1), st.integers(1, 60)
)
def test_chunked_schedule_matches_single_pass(weights, chunk_size):
    schedule, backlog_minima = [], []
    for start in range(0, 8 * chunk_size, chunk_size):
        schedule += iter_pfair_slots(weights, start, start + chunk_size, backlog_minima)
        backlog_minima += find_backlog_minima(weights, start, start + chunk_size)
    assert schedule == list(iter_pfair_slots(weights, 0, 8 * chunk_size))


def test_integer_weights_preserve_simple_ratios_exactly_and_others_within_tolerance():
    assert to_integer_weights({0: 0.7, 1: 0.2, 2: 0.1}) == {0: 7, 1: 2, 2: 1}
    assert to_integer_weights({0: 1 / 3, 1: 2 / 3}) == {0: 1, 1: 2}
    weights = {0: 2**0.5, 1: 3**0.5, 2: 1, 3: 1e-12, 4: 1e-30}
    integer_weights = to_integer_weights(weights)
    assert integer_weights[4] == 1
    for source_id, weight in weights.items():
        expected = pytest.approx(weight / sum(weights.values()), rel=1e-15, abs=1e-18)
        assert integer_weights[source_id] / sum(integer_weights.values()) == expected


def test_mix_is_fair_in_every_prefix_and_stops_when_a_source_is_exhausted(spark):
    docs = create_corpus(
        spark, {"web": 600, "books": 30, "code": 200, "spam": 50, "other": 9, None: 21}
    )
    weights = {"web": 5, "books": 3, "code": 1, None: 1}
    options = {"block_size": 1, "size": F.lit(1), "epochs": 2}
    rows = mix_sources(docs, weights | {"spam": 0, "absent": 4}, **options).collect()

    assert [row.slot for row in rows] == list(range(201))
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert_proportional_fairness(
        [{"other": None}.get(r.document.source, r.document.source) for r in rows],
        weights,
    )
    doc_counts = Counter(row.document for row in rows)
    assert [count for doc, count in doc_counts.items() if doc.source == "books"] == [
        2
    ] * 30
    assert {count for doc, count in doc_counts.items() if doc.source != "books"} == {1}

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            mix_sources(docs.repartition(5), weights | {"spam": 0}, **options).collect()
            == rows
        )


def test_mix_shuffles_once_and_is_unchanged_without_broadcast(spark, monkeypatch):
    docs = stored(create_corpus(spark, {"web": 300, "books": 100}))
    weights = {"web": 2, "books": 1}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = mix_sources(docs, weights, block_size=25)
        assert get_physical_plan(mixed_df).count("- Exchange ") == 1
        monkeypatch.setattr("uptake.llm.mixing.BROADCAST_ROWS", 0)
        assert mix_sources(docs, weights, block_size=25).collect() == mixed_df.collect()


def test_heavily_duplicated_row_is_spread_across_all_partitions(spark):
    docs = create_corpus(spark, {"web": 400}).union(
        documents(spark, [(7, "x" * 9, "en", "web")] * 400)
    )
    mixed_df = mix_sources(docs, {"web": 1}, block_size=10)
    rows = mixed_df.withColumn("task", F.spark_partition_id()).collect()
    assert [row.slot for row in rows] == list(range(800))
    partition_counts = Counter(row.task for row in rows if row.document.doc_id == 7)
    assert (
        partition_counts.total() == 401
        and len(partition_counts) == 8
        and max(partition_counts.values()) < 75
    )


def test_temperature_scaling_upweights_small_sources_up_to_max_boost(spark):
    docs = create_corpus(spark, {"a": 800, "b": 150, "c": 46, "d": 2, None: 2})
    weights = dict(
        compute_temperature_weights(docs, exponent=0.5, max_boost=2).collect()
    )
    scale = 0.9 / (800**0.5 + 150**0.5)
    capped_weights = {"c": 0.092, "d": 0.004, None: 0.004}
    assert weights == pytest.approx(
        capped_weights | {"b": scale * 150**0.5, "a": scale * 800**0.5}
    )


def test_mix_respects_weights_with_one_hot_source_and_thousands_of_small_sources(
    spark, monkeypatch
):
    monkeypatch.setattr("uptake.llm.pfair.MIN_RUN", 1)
    sources = ["hot"] * 2_000 + [f"small{n:04}" for n in range(2_000)] * 2
    docs = stored(
        documents(spark, [(n, "x" * 399, "en", s) for n, s in enumerate(sources)])
    )
    rows = mix_sources(docs, compute_temperature_weights(docs)).collect()

    counts = Counter()
    for position, row in enumerate(rows, 1):
        source = row.document.source
        counts[source] += 1
        assert row.weight == pytest.approx(1 / 6 if source == "hot" else 5 / 6 / 2_000)
        assert row.release <= row.slot < row.deadline
        assert position == len(rows) or row.slot < rows[position].slot
    assert counts.pop("hot") == pytest.approx(800, abs=15)
    assert len(counts) == 2_000 and set(counts.values()) == {2}


def test_weights_dataframe_gives_same_schedule_for_one_or_many_tasks(
    spark, monkeypatch
):
    docs = stored(
        create_corpus(spark, {"hot": 400, None: 7} | {f"s{n}": n for n in range(1, 30)})
    )
    weights_df = compute_temperature_weights(docs)
    options = {"block_size": 10}
    rows = mix_sources(docs, weights_df, **options).collect()
    assert [row.slot for row in rows] == list(range(len(rows))) and len(rows) >= 673
    exact_weights = {
        source: Fraction(weight) for source, weight in weights_df.collect()
    }
    assert_proportional_fairness([row.document.source for row in rows], exact_weights)
    monkeypatch.setattr("uptake.llm.pfair.MIN_RUN", 1)
    assert mix_sources(docs, weights_df, **options).collect() == rows
    with pytest.raises(ValueError, match="one for each source"):
        mix_sources(docs, weights_df.union(weights_df))


def test_long_mix_does_not_drift_from_irrational_weights(spark):
    weights = {"a": 2**0.5, "b": 3**0.5, "c": 1}
    docs = stored(create_corpus(spark, dict.fromkeys(weights, 420)))
    rows = mix_sources(docs, weights, block_size=1, size=F.lit(1_000)).collect()
    assert rows[-1].slot > 1_000_000
    for row in rows:
        target = weights[row.document.source] / sum(weights.values())
        assert abs(row.block - target * row.slot) < 1
        assert row.weight == pytest.approx(target, abs=1e-15)


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    mixed_df = mix_documents(docs, {None: 1})
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns
    assert_same_rows([row[:4] for row in rows], EDGE_CASE_ROWS)
    assert_other_columns_intact(rows)
    empty_df = docs.limit(0)
    assert (
        mix_documents(empty_df, compute_temperature_weights(empty_df)).collect() == []
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"a": -1})


def test_sample_byte_proportions_match_source_weights(spark, sample):
    rows = mixed_sources(spark, sample).collect()
    bytes_by_source = Counter()
    for row in rows:
        assert (
            row.start == bytes_by_source[row.source]
            and abs(row.block - row.weight * row.slot) < 1
        )
        bytes_by_source[row.source] += row.size
    assert len({row.doc_id for row in rows}) == len(rows) > 750
    for source, weight in {(row.source, row.weight) for row in rows}:
        assert bytes_by_source[source] / bytes_by_source.total() == pytest.approx(
            weight, abs=0.015
        )
