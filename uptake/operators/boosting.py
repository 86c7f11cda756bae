"""Gradient-boosted trees equivalent to MLlib's `GBTClassifier`, at a much lower cost per row.

Rows are binned once and cached as columnar blocks. At each tree level, Spark aggregates histograms
only for the smaller child of each split; the sibling's is derived by subtraction from the parent's.
Split candidates, gains and step sizes match MLlib, so only tie-breaking between splits can differ.
"""

import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.features import FEATURES
from uptake.operators import histograms, tree_math
from uptake.operators.tree_math import Node, Tree

# Pickle these modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(tree_math)

# Reapplying the last few trees on each pass is cheaper than caching the blocks after every tree.
TREES_PER_CACHE = 4
TREES_PER_CHECKPOINT = 25 * TREES_PER_CACHE
# Above this total size, histograms are reduced in stages so no single process receives them all.
BYTES_PER_SUM = 64 * 1024**2
MIN_CANDIDATE_ROWS = 10_000
# Gains within this relative tolerance are tied. Ties go to the first feature, so floating-point
# error doesn't decide the split.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Booster:
    """Trains boosted trees on rows of `features`, `label` and `weight` with balanced class weights.

    `categories` maps each categorical feature's index to its cardinality.
    """

    examples: DataFrame
    negatives: int
    positives: int
    categories: Mapping[int, int]
    bins: int
    depth: int
    min_leaf_rows: int
    seed: int

    def fit(self, num_trees: int, learning_rate: float) -> list[Tree]:
        """Train `num_trees` trees with leaf values in log-odds."""
        blocks = self._blocks().persist(StorageLevel.MEMORY_AND_DISK)
        cached_rdds, trees, pending = [blocks], [], []
        try:
            for tree_idx in range(num_trees):
                if len(pending) == TREES_PER_CACHE:
                    blocks, pending = (
                        blocks.map(partial(histograms.advanced, trees=pending)),
                        [],
                    )
                    cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                    if tree_idx % TREES_PER_CHECKPOINT == 0:
                        blocks.checkpoint()
                updated_blocks = blocks.map(partial(histograms.advanced, trees=pending))
                # The first tree fits the labels without shrinkage. Later trees update half the
                # log-odds, hence the factor of 2.
                trees.append(
                    self._grow(updated_blocks, 2 * learning_rate if tree_idx else 1.0)
                )
                pending = [*pending, trees[-1]]
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for blocks in cached_rdds:
                blocks.unpersist()
        return [
            {node_id: self._unbinned(node) for node_id, node in tree.items()}
            for tree in trees
        ]

    @property
    def _positive_weight(self) -> float:
        return self.negatives / self.positives

    @cached_property
    def _thresholds(self) -> dict[int, np.ndarray]:
        """Split candidates for each numeric feature, computed from the same sample MLlib uses."""
        spark = self.examples.sparkSession
        df = self.examples
        sample_size = max(self.bins**2, MIN_CANDIDATE_ROWS)
        fraction = min(1.0, sample_size / (self.negatives + self.positives))
        if fraction < 1:
            # `DataFrame.sample` would select different rows than MLlib and produce different trees.
            seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
                self.seed
            ).nextInt()
            sampled_rdd = df._jdf.javaRDD().sample(False, fraction, seed)
            schema = df._jdf.schema()
            df = DataFrame(
                spark._jsparkSession.createDataFrame(sampled_rdd, schema), spark
            )
        numeric_indices = [
            idx for idx in range(len(FEATURES)) if idx not in self.categories
        ]
        total = fraction * 2 * self.negatives
        bins = self.bins
        pos_weight = self._positive_weight

        def find_split_candidates(counts: pa.Table) -> pa.Table:
            _, values, row_counts, positives = (
                c.to_numpy() for c in counts.sort_by("col").columns
            )
            weights = row_counts - positives + positives * pos_weight
            edges = histograms.bin_edges(values, weights, row_counts.sum(), total, bins)
            edges = pa.array([edges], pa.list_(pa.float64()))
            return pa.table({"pos": counts["pos"][:1], "cuts": edges})

        edges_by_feature = dict(
            df.select(F.posexplode(vector_to_array("features")), "label")
            .filter(F.col("pos").isin(numeric_indices) & (F.col("col") != 0))
            .groupBy("pos", "col")
            .agg(F.count("*"), F.sum("label"))
            .groupBy("pos")
            .applyInArrow(find_split_candidates, "pos int, cuts array<double>")
            .collect()
        )
        return {idx: np.array(edges_by_feature.get(idx, [])) for idx in numeric_indices}

    @cached_property
    def _sizes(self) -> list[int]:
        """Number of bins per feature."""
        numeric_sizes = {idx: len(edges) + 1 for idx, edges in self._thresholds.items()}
        return [
            size for _, size in sorted({**numeric_sizes, **self.categories}.items())
        ]

    @cached_property
    def _layout(self) -> np.ndarray:
        """Indices of each feature's bins in the flattened histogram, padded with -1."""
        sizes = np.array(self._sizes)[:, None]
        bin_indices = np.arange(max(self._sizes))
        return np.where(
            bin_indices < sizes, sizes.cumsum(axis=0) - sizes + bin_indices, -1
        )

    def _blocks(self) -> RDD:
        thresholds = self._thresholds
        num_features = len(FEATURES)
        dtype = np.min_scalar_type(max(self._sizes) - 1)

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = np.vstack(
                    [
                        tree_math.to_feature_matrix(batch[0], num_features),
                        batch[1].to_numpy(),
                    ]
                )
                for idx, edges in thresholds.items():
                    matrix[idx] = edges.searchsorted(matrix[idx])
                yield pa.record_batch([[matrix.astype(dtype).tobytes()]], ["bins"])

        return (
            self.examples.select(vector_to_array("features"), "label")
            .mapInArrow(bin_batches, "bins binary")
            .rdd.map(
                lambda row: np.frombuffer(row.bins, dtype).reshape(num_features + 1, -1)
            )
            .mapPartitions(histograms.as_blocks)
        )

    def _grow(self, blocks: RDD, step_size: float) -> Tree:
        """Grow one tree on binned features, running one Spark job per level."""
        level = self._histograms(blocks, {}, [1])
        tree = {1: self._leaf(level[1][:, : self._sizes[0]].sum(axis=1), step_size)}
        for depth in range(1, self.depth + 1):
            smaller_children = []
            for node_id, histogram in level.items():
                if best_split := self._best_split(histogram):
                    tree[node_id], *child_stats = best_split
                    children = (2 * node_id, 2 * node_id + 1)
                    tree |= {
                        c: self._leaf(s, step_size)
                        for c, s in zip(children, child_stats)
                    }
                    smaller_children.append(min(children, key=lambda c: tree[c].cover))
            if depth == self.depth or not smaller_children:
                break
            child_hists = self._histograms(blocks, tree, smaller_children)
            level = child_hists | {
                c ^ 1: level[c // 2] - child_hists[c] for c in smaller_children
            }
        return tree

    def _histograms(
        self, blocks: RDD, tree: Tree, numbers: Sequence[int]
    ) -> dict[int, np.ndarray]:
        build_histograms = partial(
            histograms.of_nodes,
            tree=tree,
            numbers=numbers,
            sizes=self._sizes,
            positive_weight=self._positive_weight,
        )
        fan_in = max(2, BYTES_PER_SUM // (len(numbers) * 3 * sum(self._sizes) * 8))
        num_stages = max(1, math.ceil(math.log(blocks.getNumPartitions(), fan_in)))
        return dict(
            zip(
                numbers,
                blocks.map(build_histograms).treeReduce(operator.add, num_stages),
            )
        )

    def _best_split(
        self, histogram: np.ndarray
    ) -> tuple[Node, np.ndarray, np.ndarray] | None:
        """Return the split that most reduces residual variance, with its left and right stats."""
        stats = np.pad(histogram, [(0, 0), (0, 1)]).take(self._layout, axis=1)
        # Histogram subtraction can leave floating-point error in empty bins.
        stats[2] *= stats[0] + stats[1] > 0
        orderings = {}
        with np.errstate(divide="ignore", invalid="ignore"):
            for feature in self.categories:
                # The optimal subset is a prefix of the categories sorted by mean (Fisher, 1958).
                means = stats[2, feature] / self._weight(stats[:, feature])
                orderings[feature] = np.argsort(means, kind="stable")
                stats[:, feature] = stats[:, feature, orderings[feature]]
            left = stats.cumsum(axis=2)
            right = left[:, :, -1:] - left
            w_left = self._weight(left)
            w_right = self._weight(right)
            diff = (left[2] / w_left - right[2] / w_right) / (w_left + w_right)
            min_rows = np.minimum(left[0] + left[1], right[0] + right[1])
            gains = np.where(
                min_rows >= max(1, self.min_leaf_rows), w_left * w_right * diff**2, 0.0
            )
        feature, bin_idx = np.argwhere(gains >= gains.max() * (1 - TIE_TOLERANCE))[
            0
        ].tolist()
        if gains[feature, bin_idx] <= histograms.EPSILON:
            return None
        codes = (
            tuple(orderings[feature][: bin_idx + 1].tolist())
            if feature in orderings
            else None
        )
        split = Node(
            int(left[:2, 0, -1].sum()), feature=feature, threshold=bin_idx, codes=codes
        )
        return split, left[:, feature, bin_idx], right[:, feature, bin_idx]

    def _weight(self, stats: np.ndarray) -> np.ndarray:
        return stats[0] + stats[1] * self._positive_weight

    def _leaf(self, stats: np.ndarray, step: float) -> Node:
        return Node(
            int(stats[0] + stats[1]), value=float(step * stats[2] / self._weight(stats))
        )

    def _unbinned(self, node: Node) -> Node:
        if node.feature not in self._thresholds:
            return node
        return node._replace(
            threshold=float(self._thresholds[node.feature][node.threshold])
        )
