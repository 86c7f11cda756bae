"""Score and explain accounts with a newly trained or persisted tree ensemble.

Both are narrow transformations with no shuffle. The JVM packs each account's features into one
array, and only that array is sent to Python, in Arrow batches.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.features import CATEGORY_FEATURES, FEATURES, FLAG_FEATURES
from uptake.functions.scores import sigmoid
from uptake.operators import tree_math
from uptake.operators.categories import Vocabulary

# Pickle by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tree_math)


class TreeNode(NamedTuple):
    """An ensemble node in its storage format. The children of node n are 2n and 2n + 1.

    A `numeric` node sends values up to and including `threshold` left, and a `category` node those
    in `categories`. Everything else goes right, including null. `cover` counts the training rows
    that reached the node, and `leaf_value` is in log-odds.
    """

    tree_no: int
    node_no: int
    kind: str
    feature: str = ""
    threshold: float = 0.0
    categories: Sequence[str] = ()
    cover: int = 1
    leaf_value: float = 0.0


class TreeEnsemble:
    """Decision trees over the model features, whose leaf values sum to the log-odds of adoption."""

    def __init__(self, nodes: Iterable[TreeNode]):
        self.nodes = sorted(nodes)
        self._categories = {
            name: sorted(
                {
                    value
                    for n in self.nodes
                    if n.feature == name
                    for value in n.categories
                }
            )
            for name in CATEGORY_FEATURES
        }
        trees = defaultdict(dict)
        for node in self.nodes:
            trees[node.tree_no][node.node_no] = self._coded(node)
        self._trees = list(trees.values())

    @property
    def base_value(self) -> float:
        """The expected log-odds when no feature is known."""
        return math.fsum(map(tree_math.expected_value, self._trees))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `log_odds` and the uncalibrated probability `raw_score`."""
        trees, width = self._trees, len(FEATURES)

        @F.arrow_udf("double")
        def tree_log_odds(batch: pa.Array) -> pa.Array:
            return pa.array(
                tree_math.log_odds(trees, tree_math.to_feature_matrix(batch, width))
            )

        scored = self._apply(df, "log_odds", tree_log_odds)
        return scored.withColumn("raw_score", sigmoid(F.col("log_odds")))

    def explain(self, df: DataFrame) -> DataFrame:
        """Add `base_value` and per-feature `attributions`, which together sum to the log-odds."""
        explainer = tree_math.Explainer(self._trees)
        width = len(FEATURES)

        @F.arrow_udf("array<double>")
        def tree_shap(batch: pa.Array) -> pa.Array:
            values = explainer.shapley_values(tree_math.to_feature_matrix(batch, width))
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * width, values.T.ravel()
            )

        with_base_value = df.withColumn("base_value", F.lit(self.base_value))
        return self._apply(with_base_value, "attributions", tree_shap)

    def _apply(
        self, df: DataFrame, output_col: str, udf: Callable[[Column], Column]
    ) -> DataFrame:
        """Encode the features as an array of doubles and add the result of `udf` as `output_col`.

        Flags are encoded as 1 or 0. Categories used in a split map to their vocabulary index; other
        categories and null map to -1.
        """
        inputs = {feature: F.col(feature).cast("double") for feature in FEATURES}
        inputs |= {flag: F.zeroifnull(inputs[flag]) for flag in FLAG_FEATURES}
        code_cols = {feature: f"_{feature}_code" for feature in CATEGORY_FEATURES}
        for feature, code_col in code_cols.items():
            vocabulary = Vocabulary.of(
                df.sparkSession, feature, self._categories[feature]
            )
            df = vocabulary.with_code(df, code_col)
            inputs[feature] = F.col(code_col).cast("double")
        return df.withColumn(output_col, udf(F.array(*inputs.values()))).drop(
            *code_cols.values()
        )

    def _coded(self, node: TreeNode) -> tree_math.Node:
        if node.kind == "leaf":
            return tree_math.Node(node.cover, value=node.leaf_value)
        expected_kind = "category" if node.feature in CATEGORY_FEATURES else "numeric"
        if node.feature not in FEATURES or node.kind != expected_kind:
            raise ValueError(
                f"tree {node.tree_no} has a {node.kind} test on {node.feature!r}"
            )
        feature_idx = FEATURES.index(node.feature)
        if expected_kind == "numeric":
            return tree_math.Node(
                node.cover, feature=feature_idx, threshold=node.threshold
            )
        codes = tuple(
            bisect_left(self._categories[node.feature], v) for v in node.categories
        )
        return tree_math.Node(node.cover, feature=feature_idx, codes=codes)
