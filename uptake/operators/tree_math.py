"""Batch prediction and Shapley values for tree ensembles, in NumPy.

`inputs` is a matrix with a row per feature and a column per account; missing values are NaN. This
module is pickled by value and shipped to executors, so it imports nothing else from the package.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Maximum splits per Shapley lookup table, so their outcomes fit in a one-byte index.
TABLE_TESTS = 8


class Node(NamedTuple):
    """A leaf with a `value`, or a split on the input at index `feature`."""

    cover: float
    value: float = 0.0
    feature: int | None = None
    threshold: float = 0.0
    codes: tuple[int, ...] | None = None

    def goes_left(self, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the feature values that take the left branch."""
        return (
            values <= self.threshold
            if self.codes is None
            else np.isin(values, self.codes)
        )


# Nodes keyed by id: the root is 1, and the children of n are 2n and 2n + 1.
Tree = dict[int, Node]


def to_feature_matrix(batch: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow batch with `width` feature values per account to an input matrix."""
    values = batch.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(batch), width).T)


def log_odds(trees: Sequence[Tree], inputs: np.ndarray) -> np.ndarray:
    """Compute each account's log-odds by summing its leaf values across all trees."""
    total = np.zeros(inputs.shape[1])
    for tree in trees:
        stack = [(1, np.arange(inputs.shape[1]))]
        while stack:
            node_id, indices = stack.pop()
            node = tree[node_id]
            if node.feature is None:
                total[indices] += node.value
            elif indices.size:
                left_mask = node.goes_left(inputs[node.feature].take(indices))
                stack += [
                    (2 * node_id, indices[left_mask]),
                    (2 * node_id + 1, indices[~left_mask]),
                ]
    return total


def expected_value(tree: Tree) -> float:
    """Return the mean leaf value over the tree's training rows."""
    return sum(node.value * node.cover for node in tree.values()) / tree[1].cover


def shapley_values(trees: Sequence[Tree], inputs: np.ndarray) -> np.ndarray:
    """Compute Shapley values for a single batch. For multiple batches, reuse an `Explainer`."""
    return Explainer(trees).shapley_values(inputs)


class _Branch(NamedTuple):
    """The node ids of a subtree and its ancestors (`numbers`), and of their splits (`tests`).

    `table` holds the Shapley values of the subtree's leaves, indexed by feature and split outcomes.
    """

    numbers: frozenset[int]
    tests: list[int]
    table: dict[int, np.ndarray] | None = None


class Explainer:
    """Exact path-dependent Shapley values (Lundberg, Erion and Lee, 2018).

    A leaf's contribution to the expected output is its value times one factor per feature on its
    path: for a known feature, whether the account is `on_path`; otherwise, the `fraction` of
    training rows that are. For such a product, the Shapley value of feature i is (Owen, 1972)

        value * (on_path[i] - fraction[i]) * integral over t from 0 to 1 of the product,
        over the other features j, of fraction[j] + t * (on_path[j] - fraction[j]).

    The integrand is a polynomial, which Gauss-Legendre quadrature integrates exactly.

    Neighbouring leaves depend on the same few splits. On the first batch, their contributions are
    summed for every combination of split outcomes and cached, so accounts only need table lookups.
    """

    def __init__(self, trees: Sequence[Tree]):
        self._trees = trees
        self._branches = None
        self._rules = {}

    def shapley_values(self, inputs: np.ndarray) -> np.ndarray:
        """Return the Shapley values for a batch, with the same shape as `inputs`."""
        if self._branches is None:
            self._branches = [list(self._split_up(tree)) for tree in self._trees]
        result = np.zeros(inputs.shape)
        size = inputs.shape[1]
        for tree, branches in zip(self._trees, self._branches):
            splits = {
                node_id: node
                for node_id, node in tree.items()
                if node.feature is not None
            }
            left_masks = {
                n: node.goes_left(inputs[node.feature]) for n, node in splits.items()
            }
            for branch in branches:
                if branch.table is None:
                    for feature, effect in self._effects(
                        tree, branch, left_masks, size
                    ).items():
                        result[feature] += effect
                    continue
                outcomes = np.zeros(size, dtype=np.uint8)
                for node_id in reversed(branch.tests):
                    outcomes += outcomes + left_masks[node_id].view(np.uint8)
                outcomes = outcomes.astype(np.intp)
                for feature, effect in branch.table.items():
                    result[feature] += effect.take(outcomes)
        return result

    def _split_up(self, tree: Tree, root_id: int = 1) -> Iterator[_Branch]:
        """Partition the leaves under `root_id` into branches with precomputed lookup tables.

        Only leaves with more than `TABLE_TESTS` splits on their path get no table.
        """
        level = root_id.bit_length()
        subtree_ids = [
            n for n in tree if n >> max(0, n.bit_length() - level) == root_id
        ]
        node_ids = frozenset(subtree_ids + [root_id >> shift for shift in range(level)])
        branch = _Branch(
            node_ids, sorted(n for n in node_ids if tree[n].feature is not None)
        )
        if len(branch.tests) <= TABLE_TESTS:
            outcomes = np.arange(2 ** len(branch.tests))
            left_masks = {
                node_id: outcomes >> bit & 1 for bit, node_id in enumerate(branch.tests)
            }
            yield branch._replace(
                table=self._effects(tree, branch, left_masks, outcomes.size)
            )
        elif tree[root_id].feature is None:
            yield branch
        else:
            yield from self._split_up(tree, 2 * root_id)
            yield from self._split_up(tree, 2 * root_id + 1)

    def _effects(
        self,
        tree: Tree,
        branch: _Branch,
        left_masks: Mapping[int, np.ndarray],
        size: int,
    ) -> dict[int, np.ndarray]:
        """Sum a branch's Shapley values per feature, for `size` samples routed by `left_masks`."""
        totals = {}
        for value, fractions, off_path_bits in _leaf_paths(
            tree, branch, left_masks, size
        ):
            depth = len(fractions)
            if depth not in self._rules:
                self._rules[depth] = np.polynomial.legendre.leggauss(depth // 2 + 1)
            # Samples with the same off-path bitmask get the same Shapley values.
            if 2**depth <= size:
                patterns = np.arange(2**depth)
                pattern_indices = off_path_bits
            else:
                patterns, pattern_indices = np.unique(
                    off_path_bits, return_inverse=True
                )
            unit_effects = _unit_effects(
                np.array([*fractions.values()]), patterns, *self._rules[depth]
            )
            for feature, effect in zip(fractions, value * unit_effects):
                totals[feature] = totals.get(feature, 0.0) + effect.take(
                    pattern_indices
                )
        return totals


def _leaf_paths(
    tree: Tree, branch: _Branch, left_masks: Mapping[int, np.ndarray], size: int
) -> Iterator[tuple[float, dict, np.ndarray]]:
    """Yield each leaf's value, cover fraction per path feature, and off-path bitmask per sample.

    Bit k is set if the sample diverges from the path at a split on the path's k-th feature.
    """
    stack = [(1, {}, np.zeros(size, dtype=np.intp))]
    while stack:
        node_id, fractions, off_path_bits = stack.pop()
        if node_id not in branch.numbers:
            continue
        node = tree[node_id]
        if node.feature is None:
            yield node.value, fractions, off_path_bits
            continue
        bit = 1 << [*fractions, node.feature].index(node.feature)
        right_bits = left_masks[node_id] * bit
        for child, child_bits in (
            (2 * node_id, right_bits ^ bit),
            (2 * node_id + 1, right_bits),
        ):
            fraction = fractions.get(node.feature, 1.0) * tree[child].cover / node.cover
            stack.append(
                (
                    child,
                    fractions | {node.feature: fraction},
                    off_path_bits | child_bits,
                )
            )


def _unit_effects(
    fractions: np.ndarray, patterns: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute Shapley values for a leaf of value 1, per path feature and off-path bit pattern."""
    on_path = 1 - (patterns >> np.arange(len(fractions))[:, None] & 1)
    deltas = on_path - fractions[:, None]
    factors = fractions[:, None] + (points[:, None, None] + 1) / 2 * deltas
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return deltas * (weights[:, None, None] / 2 * leave_one_out_products).sum(axis=0)
