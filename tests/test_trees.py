"""Tests for tree ensemble scores and Shapley values against brute-force implementations."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import awkward_bank, brute_force
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    write_bank_tables,
)
from uptake.definitions import get_definition_sql
from uptake.errors import ChecksFailed
from uptake.features import FEATURES, KEY, NUMERIC_FEATURES
from uptake.operators import tree_math
from uptake.operators.trees import TreeEnsemble, TreeNode
from uptake.plans import rescoring
from uptake.plans.preparation import feature_matrix
from uptake.sources.models import read_trees

SHAP_FEATURES = NUMERIC_FEATURES[:6]
TREE_STRATEGY = st.recursive(
    st.tuples(st.integers(1, 1000), st.floats(-2, 2)),
    lambda subtree: st.tuples(
        st.sampled_from(SHAP_FEATURES), st.integers(0, 2), subtree, subtree
    ),
    max_leaves=16,
)
ACCOUNTS_STRATEGY = st.lists(
    st.tuples(*[st.sampled_from([0.0, 1.0, 2.0, 3.0, math.nan])] * len(SHAP_FEATURES)),
    min_size=1,
    max_size=12,
)


def build_nodes(spec, node_no=1):
    """Build nodes from a leaf `(cover, value)` or a split `(feature, threshold, left, right)`."""
    if len(spec) == 2:
        return [TreeNode(0, node_no, "leaf", cover=spec[0], leaf_value=spec[1])]
    left = build_nodes(spec[2], 2 * node_no)
    right = build_nodes(spec[3], 2 * node_no + 1)
    cover = left[0].cover + right[0].cover
    return [
        TreeNode(0, node_no, "numeric", spec[0], spec[1], cover=cover),
        *left,
        *right,
    ]


def build_tree(nodes):
    return {
        node.node_no: tree_math.Node(
            node.cover,
            node.leaf_value,
            FEATURES.index(node.feature) if node.feature else None,
            node.threshold,
        )
        for node in nodes
    }


def load_feature_rows(source):
    return {
        row[KEY]: row
        for row in run_sql(source, get_definition_sql("feature_matrix")).to_pylist()
    }


def published_row(explained):
    """Return an explained account's expected output row, calibrated at slope 6 and intercept -3."""
    score = 1 / (1 + math.exp(3 - 6 / (1 + math.exp(-explained.log_odds))))
    segment = "Low" if score <= 0.4 else "Medium" if score <= 0.7 else "High"
    attributions = explained.attributions
    ranked_indices = sorted(
        range(24), key=lambda i: (abs(attributions[i]), i), reverse=True
    )
    drivers = [
        value
        for i in ranked_indices[:3]
        for value in (FEATURES[i], round(attributions[i], 4))
    ]
    return (explained.account_id, round(score, 4), segment, *drivers)


@settings(deadline=None, database=None)
@given(TREE_STRATEGY, ACCOUNTS_STRATEGY)
def test_random_tree_scores_and_shapley_values_match_brute_force(spec, accounts):
    nodes = build_nodes(spec)
    inputs = np.array(accounts).T
    scores = tree_math.log_odds([build_tree(nodes)], inputs)
    shap_values = tree_math.shapley_values([build_tree(nodes)], inputs)
    for i, feature_values in enumerate(accounts):
        account = dict(zip(SHAP_FEATURES, feature_values))
        assert scores[i] == brute_force.expected_log_odds(nodes, account, FEATURES)
        expected = brute_force.shapley_values(nodes, account)[: len(SHAP_FEATURES)]
        assert shap_values[:, i] == pytest.approx(expected, abs=1e-12)


def test_explainer_reuses_cached_shapley_values_across_batches(monkeypatch):
    rng = np.random.default_rng(3)

    def build_spec(depth):
        if not depth:
            return int(rng.integers(1, 100)), rng.normal()
        return (
            SHAP_FEATURES[rng.integers(len(SHAP_FEATURES))],
            rng.random(),
            build_spec(depth - 1),
            build_spec(depth - 1),
        )

    nodes = build_nodes(build_spec(5))
    inputs = rng.random((len(SHAP_FEATURES), 10))
    explainer = tree_math.Explainer([build_tree(nodes)])
    explainer.shapley_values(inputs[:, :1])
    monkeypatch.setattr(
        tree_math, "_unit_effects", lambda *_: pytest.fail("integrated again")
    )
    for feature_values, shap_values in zip(
        inputs.T, explainer.shapley_values(inputs).T
    ):
        expected = brute_force.shapley_values(
            nodes, dict(zip(SHAP_FEATURES, feature_values))
        )
        assert shap_values == pytest.approx(expected[: len(SHAP_FEATURES)], abs=1e-12)


def test_shapley_additivity_holds_for_path_with_all_numeric_features():
    spec = (5, 1.0)
    for depth in range(30):
        spec = (NUMERIC_FEATURES[depth % 19], 0.95, spec, (depth + 1, -0.1 * depth))
    nodes = build_nodes(spec)
    inputs = np.random.default_rng(5).random((19, 200))
    expected = tree_math.log_odds(
        [build_tree(nodes)], inputs
    ) - brute_force.expected_log_odds(nodes, {}, [])
    assert tree_math.shapley_values([build_tree(nodes)], inputs).sum(
        axis=0
    ) == pytest.approx(expected)


def test_attributions_for_categories_flags_and_nulls_match_brute_force(spark, awkward):
    nodes = read_trees(spark, awkward).nodes
    expected = [
        (
            key,
            brute_force.expected_log_odds(nodes, account, FEATURES),
            brute_force.expected_log_odds(nodes, account, []),
            brute_force.shapley_values(nodes, account),
        )
        for key, account in load_feature_rows(awkward).items()
    ]
    assert_same_rows(rescoring.explain_with_stored_trees(spark, awkward), expected)


@pytest.fixture(scope="module")
def explained(spark, sample):
    return rescoring.explain_with_stored_trees(spark, sample).collect()


def test_stored_ensemble_attributions_are_additive_and_zero_for_unused_features(
    spark, sample, explained
):
    nodes = read_trees(spark, sample).nodes
    accounts = load_feature_rows(sample)
    unused_features = set(FEATURES) - {node.feature for node in nodes}
    assert len(explained) == len(accounts) and unused_features
    for row in explained:
        assert row.base_value + sum(row.attributions) == pytest.approx(
            row.log_odds, abs=1e-10
        )
        assert all(
            row.attributions[FEATURES.index(name)] == 0 for name in unused_features
        )


def test_stored_trees_with_many_features_match_brute_force(spark, sample):
    nodes = read_trees(spark, sample).nodes
    accounts = load_feature_rows(sample)
    feature_counts = Counter(
        tree for tree, _ in {(n.tree_no, n.feature) for n in nodes if n.feature}
    )
    # Brute-force cost doubles with each additional feature in a tree.
    small_trees = TreeEnsemble(
        node for node in nodes if feature_counts[node.tree_no] <= 11
    )
    assert len(small_trees.nodes) > 100
    for row in small_trees.explain(feature_matrix(spark, sample)).take(3):
        expected = brute_force.shapley_values(
            small_trees.nodes, accounts[row.account_id]
        )
        assert row.attributions == pytest.approx(expected, abs=1e-12)


def test_importance_is_the_mean_absolute_attribution(spark, sample, explained):
    means = np.abs([row.attributions for row in explained]).mean(axis=0)
    ranked = sorted(zip(FEATURES, means), key=lambda entry: (-entry[1], entry[0]))
    importance_df = rescoring.stored_model_importance(spark, sample)
    assert get_physical_plan(importance_df).count("tree_shap") == 1
    assert_same_rows(
        importance_df, [(*entry, rank) for rank, entry in enumerate(ranked, start=1)]
    )


def test_rescoring_publishes_score_segment_and_drivers(spark, sample, explained):
    assert_same_rows(
        rescoring.rescore_accounts(spark, sample), map(published_row, explained)
    )


def test_candidates_are_the_high_scoring_eligible_accounts_without_a_loan(
    spark, sample, explained
):
    flags = run_sql(sample, get_definition_sql("funnel_stage_flags")).to_pylist()
    prospect_ids = {
        row[KEY] for row in flags if row["is_eligible"] and not row["is_adopted"]
    }
    rows = [row[:4] for row in map(published_row, explained) if row[0] in prospect_ids]
    ranked = sorted(
        (row for row in rows if row[1] >= 0.7), key=lambda row: (-row[1], row[0])
    )
    assert ranked
    assert_same_rows(
        rescoring.offer_candidates(spark, sample),
        [(rank, *row) for rank, row in enumerate(ranked, start=1)],
    )


def test_invalid_scores_are_not_published(spark, tmp_path):
    broken_tree = [(1, 0, 1, "leaf", "", 0.0, [], 1, math.nan)]
    source = write_bank_tables(
        tmp_path / "raw", awkward_bank.TABLES | {"tree_node": broken_tree}
    )
    with pytest.raises(ChecksFailed):
        rescoring.rescore_accounts(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_ensemble_rejects_unknown_feature():
    with pytest.raises(ValueError, match="shoe_size"):
        TreeEnsemble(build_nodes(("shoe_size", 1, (1, 0.0), (1, 1.0))))
