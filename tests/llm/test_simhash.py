"""Tests for SimHash, pigeonhole search and connected components against all-pairs comparison."""

import random
import re
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_other_columns_intact,
    create_edge_case_documents,
)
from uptake.llm import clouds, pigeonhole
from uptake.llm.components import EDGE_SCHEMA, connected_components
from uptake.llm.queries import near_copy_groups
from uptake.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    mark_near_duplicates,
)
from uptake.session import session_settings


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def find_pairs_within_distance(codes, distance):
    return [
        (a, b)
        for a in codes
        for b in codes
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def find_components(edges):
    """Return the connected components that have more than one node."""
    component_by_node = {}
    for a, b in edges:
        if component_by_node.setdefault(a, {a}) is not component_by_node.setdefault(
            b, {b}
        ):
            component_by_node[a] |= component_by_node[b]
            component_by_node |= dict.fromkeys(
                component_by_node[b], component_by_node[a]
            )
    return {frozenset(nodes) for nodes in component_by_node.values() if len(nodes) > 1}


def brute_force_near_duplicates(rows):
    codes = [reference_fingerprint(row[1]) for row in rows]
    roots = {
        code: min(component)
        for component in find_components(find_pairs_within_distance(set(codes), 3))
        for code in component
    }
    ids_by_root = {}
    for (doc_id, *_), code in zip(rows, codes):
        ids_by_root.setdefault(roots.get(code, code), set()).update({doc_id} - {None})
    return [
        (row[0], f"{code:016x}", min(ids_by_root[roots.get(code, code)], default=None))
        for row, code in zip(rows, codes)
    ]


def generate_skewed_codes(distance):
    """Generate a dense cluster, shared-prefix codes and a random walk with steps near `distance`."""
    rng, codes = random.Random(distance), set()

    def flip_bits(code, num_bits, positions=range(64)):
        return code ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    codes |= {
        flip_bits(0xF0F0F0F0F0F0F0F0, rng.randint(0, 7), range(20, 44))
        for _ in range(300)
    }
    codes |= {0x123456789 << 24 | rng.getrandbits(24) for _ in range(200)}
    code = 0
    for _ in range(400):
        codes.add(
            code := flip_bits(code, rng.choice([1, distance, distance, distance + 1]))
        )
    return [code - 2**63 for code in codes]


@settings(deadline=None)
@given(st.text("aB É\t\n\x0b\x1f\u00a0", max_size=30))
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).exponential(size=(3, 6, 50)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for code in range(50):
        optimal = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, code].sum(),
        )
        assert tuple(thresholds[:, code] + 1) == optimal


def test_probe_plan_skips_bit_group_with_hot_key():
    bit_groups = [list(range(start, start + 16)) for start in range(0, 64, 16)]
    histograms = np.full((4, 1 << 16), 15.0)
    histograms[2, 7] = 300_000
    plan = pigeonhole.ProbePlan(bit_groups, histograms, total=1_000_000, distance=3)
    rare_thresholds, hot_thresholds = pigeonhole.allocate_thresholds(
        plan.costs(np.array([0, 7 << 32]))
    ).T.tolist()
    assert (
        rare_thresholds == [0, 0, 0, 0]
        and hot_thresholds[2] == -1
        and sorted(hot_thresholds) == [-1, 0, 0, 1]
    )


def test_correlated_bits_are_grouped_and_group_count_decreases_with_corpus_size():
    bits = np.random.default_rng(0).integers(0, 2, (5_000, 64))
    bits[:, 3::8] = bits[:, [3]]
    bit_groups = pigeonhole.group_bits(bits.T @ bits, len(bits), 4)
    assert sorted(sum(bit_groups, [])) == list(range(64)) and set(
        range(3, 64, 8)
    ) <= set(bit_groups[0])
    assert [pigeonhole.part_count(10**power, 3) for power in (5, 8, 10)] == [4, 3, 2]


@pytest.mark.parametrize(("distance", "parts"), [(3, 4), (3, 3), (3, 2), (5, 6)])
def test_hamming_edge_components_match_brute_force(spark, monkeypatch, distance, parts):
    monkeypatch.setattr(pigeonhole, "part_count", lambda *_: parts)
    # Lower the probe cost so that non-uniform thresholds are chosen even for this small input.
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 1)
    codes = generate_skewed_codes(distance)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "101"}
    ):
        codes_df = create_df(spark, "code bigint", *zip(codes))
        edges = pigeonhole.find_hamming_edges(
            codes_df, distance, tile_codes=40
        ).collect()
    assert find_components(edges) == find_components(
        find_pairs_within_distance(codes, distance)
    )


@pytest.mark.parametrize(
    ("distance", "points", "radius"), [(3, 700, 16), (3, 42, 6), (5, 8, 3)]
)
def test_preserves_connectivity_at_cluster_boundary(
    spark, monkeypatch, distance, points, radius
):
    monkeypatch.setattr(clouds, "POINTS_PER_CODE", points)
    assert clouds.cloud_radius(distance) == radius
    codes = generate_skewed_codes(distance)
    codes_df = create_df(spark, "code bigint", *zip(codes))
    with patch.object(
        pigeonhole, "cloud_links", wraps=clouds.cloud_links
    ) as cloud_links_spy:
        edges = pigeonhole.find_hamming_edges(
            codes_df, distance, tile_codes=8, cloud_codes=8
        ).collect()
    assert cloud_links_spy.call_args.args[0].count() > 100
    assert find_components(edges) == find_components(
        find_pairs_within_distance(codes, distance)
    )


@pytest.mark.parametrize("distance", [0, 1, 3])
def test_sparse_cluster_edges_are_within_distance(spark, distance):
    rng = random.Random(0)
    centre = -0x0123456789ABCDEF
    masks = {sum(1 << bit for bit in rng.sample(range(64), n % 8)) for n in range(600)}
    codes = [centre ^ (mask + 2**63) % 2**64 - 2**63 for mask in masks]
    members_df = create_df(
        spark, "code bigint, centre bigint", *[(code, centre) for code in codes * 2]
    )
    assert members_df.agg(clouds.majority_code()).first()[0] == centre
    edges = clouds.cloud_links(members_df, distance).collect()
    expected_pairs = find_pairs_within_distance(codes, distance)
    assert set(edges) <= set(expected_pairs) and find_components(
        edges
    ) == find_components(expected_pairs)


def test_contracts_path_and_star_graphs_to_fit_one_task(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 500)]
        + [(900, 901)] * 2
    )
    result_rows = connected_components(
        create_df(spark, EDGE_SCHEMA, *edges), links_per_task=30
    ).collect()
    assert (
        len(result_rows) == 301 + 499 + 2
        and len({row.root for row in result_rows}) == 3
    )
    assert find_components(result_rows) == find_components(edges)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    assert_same_rows(
        [row[:3] for row in mark_near_duplicates(docs).collect()],
        brute_force_near_duplicates(EDGE_CASE_ROWS),
    )
    deduplicated_rows = drop_near_duplicates(docs).collect()
    expected_ids = [-(2**63), 1, 3, 6, 7, 8, 9, 9, 12, 13, 2**63 - 1, None]
    assert_same_rows([row[:1] for row in deduplicated_rows], zip(expected_ids))
    assert_other_columns_intact(deduplicated_rows)
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_sample_groups_match_brute_force(spark, sample):
    docs = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    result_rows = near_copy_groups(spark, sample).collect()
    assert_same_rows(
        [row[:3] for row in result_rows],
        brute_force_near_duplicates([tuple(d.values()) for d in docs]),
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in result_rows)


def test_skewed_bucket_replication_scales_linearly_until_tile_size_limit(
    spark, monkeypatch
):
    def get_tile_sizes(num_codes):
        entries_df = spark.range(2 * num_codes).selectExpr(
            "0L AS bucket", "id DIV 2 AS code", "id % 2 = 0 AS is_probe"
        )
        skewed_buckets = pigeonhole.find_skewed_buckets(entries_df, 8)
        tile_counts_df = (
            pigeonhole.replicate_to_tiles(entries_df, skewed_buckets, 8)
            .groupBy("tile")
            .count()
        )
        return [size for _, size in tile_counts_df.collect()]

    small_sizes = get_tile_sizes(1_000)
    large_sizes = get_tile_sizes(8_000)
    assert len(small_sizes) == len(large_sizes) >= 64 and sum(large_sizes) == 8 * sum(
        small_sizes
    )
    monkeypatch.setattr(pigeonhole, "MAX_TILE_CODES", 400)
    assert max(get_tile_sizes(8_000)) < 2 * 400 * 1.2 < min(large_sizes)
