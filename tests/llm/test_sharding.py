"""Tests for randomly shuffling rows into shards."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_other_columns_intact,
    create_edge_case_documents,
)
from uptake.llm.queries import shuffled_shards
from uptake.llm.sharding import (
    sample_hypergeometric,
    sample_partition_allocation,
    shuffle_into_shards,
    write_shards,
)


def assert_exact_slots(rows, num_shards):
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population_counts = np.array([3, 0, 2, 4])
    trials = 6_000
    outcome_counts = Counter(
        tuple(sample_hypergeometric(rng, population_counts, 4)) for _ in range(trials)
    )
    assert len(outcome_counts) == 11
    for outcome, observed in outcome_counts.items():
        expected = (
            trials
            * math.prod(map(math.comb, population_counts, outcome))
            / math.comb(9, 4)
        )
        assert abs(observed - expected) < 4 * math.sqrt(expected)


def test_per_partition_allocations_have_exact_marginals_for_billions_of_rows():
    partition_sizes = np.array([7, 0, 30_000_000_000, 1, 12_345, 0, 5_000_000_000])
    capacities = np.array(
        [partition_sizes.sum() - 20_000_000_003, 3, 0, 20_000_000_000]
    )
    matrix = np.array(
        [
            sample_partition_allocation(i, partition_sizes, capacities, seed=5)
            for i in range(len(partition_sizes))
        ]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == partition_sizes).all() and (
        matrix.sum(axis=0) == capacities
    ).all()


def test_shuffles_sorted_input_uniformly_with_one_exchange(spark):
    shuffled_df = shuffle_into_shards(
        spark.range(12_001, numPartitions=11), shards=3, seed=1
    )
    assert get_physical_plan(shuffled_df).count("Exchange") == 1
    rows = shuffled_df.collect()
    assert_exact_slots(rows, 3)
    assert sorted(row.id for row in rows) == list(range(12_001))
    assert rows == sorted(rows, key=lambda row: (row.shard, row.slot))

    ids = np.array([row.id for row in rows])
    histogram, *_ = np.histogram2d(ids, np.arange(len(ids)), bins=20)
    # Chi-squared test with 361 degrees of freedom. Two-sided, as overly even counts are also non-random.
    assert 260 < ((histogram - histogram.mean()) ** 2 / histogram.mean()).sum() < 470
    assert np.mean(ids[1:] > ids[:-1]) == pytest.approx(0.5, abs=0.015)


def test_shuffle_is_deterministic_per_seed(spark):
    baseline, same_seed, other_seed = (
        shuffle_into_shards(spark.range(99), 4, seed).collect() for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


def test_preserves_edge_case_rows_with_more_shards_than_rows(spark):
    docs = create_edge_case_documents(spark)
    rows = shuffle_into_shards(docs, 40).collect()
    assert_exact_slots(rows, 40)
    assert_same_rows([row[:4] for row in rows], EDGE_CASE_ROWS)
    assert_other_columns_intact(rows, replaced=["slot"])
    assert shuffle_into_shards(docs.limit(0), 40).collect() == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(spark.range(500, numPartitions=6), f"{tmp_path}/shards", shards=2)
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) == 3 and slots == list(range(250))


def test_sample_is_split_into_forty_shards(spark, sample):
    rows = shuffled_shards(spark, sample).collect()
    assert_exact_slots(rows, 40)
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    expected_sizes = {doc["doc_id"]: len(doc["text"].encode()) + 16 for doc in docs}
    assert {row.doc_id: row.size for row in rows} == expected_sizes
