"""NumPy routines for binning training data and building per-block histograms for tree training.

Like `tree_math`, this module is pickled by value and shipped to the executors with each task.
"""

import gc
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

from uptake.operators.tree_math import Tree

BATCHES_PER_BLOCK = 12
MAX_TRACKED_OBJECTS = 10_000
EPSILON = np.finfo(float).eps

# (bin matrix, number of negatives, current log-odds per account). The matrix has shape
# (features, accounts), with the negative examples first.
Block = tuple[np.ndarray, int, np.ndarray]


def bin_edges(
    values: np.ndarray, weights: np.ndarray, rows: int, total: float, bins: int
) -> np.ndarray:
    """Return midpoints that split a sample's expected `total` weight into equal-weight bins.

    `values` holds the sorted distinct non-zero values, and `rows` is the number of rows they cover.
    Any remaining weight is assigned to zero.
    """
    if (zero_weight := total - weights.sum()) > 100 * EPSILON * rows:
        zero_idx = values.searchsorted(0.0)
        values = np.insert(values, zero_idx, 0.0)
        weights = np.insert(weights, zero_idx, zero_weight)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cum_weights = weights.cumsum().tolist()
    edge_indices = []
    target = total / bins
    for idx, (cum_weight, next_cum_weight) in enumerate(
        zip(cum_weights, cum_weights[1:])
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            edge_indices.append(idx)
            target += total / bins
    return midpoints[edge_indices]


def as_blocks(batches: Iterator[np.ndarray]) -> Iterator[Block]:
    """Concatenate bin matrices into blocks. The last row of each matrix holds the labels."""
    while chunk := list(islice(batches, BATCHES_PER_BLOCK)):
        matrix = np.hstack(chunk)
        bins = matrix[:-1].take(np.argsort(matrix[-1], kind="stable"), axis=1)
        yield bins, np.count_nonzero(matrix[-1] == 0), np.zeros(bins.shape[1])


def advanced(block: Block, trees: Sequence[Tree]) -> Block:
    """Return the block with the predictions of `trees` added to its log-odds."""
    bins, num_negatives, log_odds = block
    for tree in trees:
        masks = _node_membership(tree, bins)
        leaf_ids = [node_id for node_id, node in tree.items() if node.feature is None]
        leaf_indices = np.zeros(len(log_odds), np.min_scalar_type(len(leaf_ids)))
        for idx, node_id in enumerate(leaf_ids):
            leaf_indices += masks[node_id].view(np.uint8) * leaf_indices.dtype.type(idx)
        log_odds = log_odds + np.take(
            [tree[node_id].value for node_id in leaf_ids], leaf_indices
        )
    return bins, num_negatives, log_odds


def of_nodes(
    block: Block,
    tree: Tree,
    numbers: Sequence[int],
    sizes: Sequence[int],
    positive_weight: float,
) -> np.ndarray:
    """Build per-node histograms of negative counts, positive counts and weighted residual sums.

    `numbers` lists the node ids. All features' bins are concatenated along the last axis, and
    `sizes` gives the number of bins per feature.
    """
    _freeze_imports()
    bins, num_negatives, log_odds = block
    masks = _node_membership(tree, bins)
    end_offsets = np.cumsum(sizes).tolist()
    histograms = np.zeros((len(numbers), 3, end_offsets[-1]))
    for histogram, node_id in zip(histograms, numbers):
        row_indices = np.flatnonzero(masks[node_id])
        n_neg = row_indices.searchsorted(num_negatives)
        logits = log_odds.take(row_indices)
        residuals = np.concatenate(
            [
                -4 / (1 + np.exp(-logits[:n_neg])),
                4 * positive_weight / (1 + np.exp(logits[n_neg:])),
            ]
        )
        for column, size, end in zip(bins, sizes, end_offsets):
            bin_indices = (column if node_id == 1 else column.take(row_indices)).astype(
                np.intp
            )
            histogram[0, end - size : end] = np.bincount(
                bin_indices[:n_neg], None, size
            )
            histogram[1, end - size : end] = np.bincount(
                bin_indices[n_neg:], None, size
            )
            histogram[2, end - size : end] = np.bincount(bin_indices, residuals, size)
    return histograms


def _node_membership(tree: Tree, bins: np.ndarray) -> dict[int, np.ndarray]:
    """Return a boolean mask of the accounts that reach each node."""
    masks = {1: np.ones(bins.shape[1], dtype=bool)}
    for node_id, node in sorted(tree.items()):
        if node.feature is not None:
            masks[2 * node_id] = masks[node_id] & node.goes_left(bins[node.feature])
            masks[2 * node_id + 1] = masks[node_id] ^ masks[2 * node_id]
    return masks


def _freeze_imports() -> None:
    """Exclude loaded modules from the full garbage collection that runs after each Python task.

    Scanning them takes longer than computing the task's histograms.
    """
    if len(gc.get_objects()) > MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()
