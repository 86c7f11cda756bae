"""Train two classifiers: a logistic regression baseline and gradient-boosted trees.

Both are fitted with MLlib, except on large training sets, where `boosting` builds the same trees.

If the training set contains only one class, both learners return a constant model that scores
every account 0.5, which fails the release gates.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.features import FEATURES, FLAG_FEATURES, KEY, LABEL, NUMERIC_FEATURES
from uptake.operators import preparation
from uptake.operators.boosting import Booster
from uptake.operators.categories import Vocabulary, fit_vocabularies
from uptake.operators.tree_math import Node, Tree
from uptake.operators.trees import TreeEnsemble, TreeNode
from uptake.workspace import checkpointed, output_folder

# MLlib samples split candidates per partition. Deriving the partition count from the row count
# alone makes the trees reproducible on any cluster.
ROWS_PER_TASK = 50_000
# Each boosting task emits a histogram per tree node, whose size is independent of the row count.
# So beyond a few tasks, grow partitions to about 100 MB of cached rows before adding more.
FEW_BOOSTING_TASKS = 8
MAX_ROWS_PER_BOOSTING_TASK = 375_000
# MLlib has less startup overhead than `Booster`, but costs several times as much per row.
MAX_MLLIB_BOOSTING_ROWS = 500_000
# Each categorical value needs its own bin, and MLlib applies that bin count to every feature.
MAX_CATEGORY_VALUES = 10_000


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. A depth of 5 gives at most 32 leaves."""

    trees: int = 500
    learning_rate: float = 0.05
    depth: int = 5
    min_leaf_rows: int = 20
    bins: int = 255
    seed: int = 42


class _ClassSizes(NamedTuple):
    negatives: int
    positives: int


@dataclass(frozen=True)
class Baseline:
    """A logistic regression on standardized and one-hot encoded features."""

    scales: dict[str, preparation.Scale]
    vocabularies: list[Vocabulary]
    regression: LogisticRegressionModel | None

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the predicted adoption probability as the column `name`."""
        if self.regression is None:
            return rows.withColumn(name, F.lit(0.5))
        packed = rows.withColumn("_row", F.struct(*rows.columns))
        scored = self.regression.transform(
            _linear_inputs(packed, self.scales, self.vocabularies)
        )
        return scored.select("_row.*", vector_to_array("probability")[1].alias(name))


def fit_baseline(train_df: DataFrame, max_iterations: int = 1_000) -> Baseline:
    """Fit an L2-regularized logistic regression with balanced class weights.

    The objective is the weighted sum of log-losses plus half the sum of squared coefficients.
    """
    sizes = _class_sizes(train_df)
    if not all(sizes):
        return Baseline({}, [], None)
    numeric_df = preparation.cast_flags_to_double(train_df)
    scales = preparation.fit_scales(numeric_df, [*NUMERIC_FEATURES, *FLAG_FEATURES])
    vocabularies = fit_vocabularies(train_df)
    features_df = _linear_inputs(train_df, scales, vocabularies)
    # MLlib divides the loss by the sum of the weights, which here equals the row count.
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / sum(sizes),
        standardization=False,
        maxIter=max_iterations,
    )
    num_partitions = math.ceil(sum(sizes) / ROWS_PER_TASK)
    examples = _prepare_training_data(
        features_df, sizes, preparation.baseline_weight, num_partitions
    )
    return Baseline(scales, vocabularies, estimator.fit(examples))


def fit_boosted(
    train_df: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> TreeEnsemble:
    """Fit class-weighted gradient-boosted trees with log-loss on the unscaled features.

    Categorical features are unordered. Each category in the training set, including null, gets its
    own bin, even if that exceeds `settings.bins`. Raises ValueError if a feature has more than
    `MAX_CATEGORY_VALUES` categories.
    """
    sizes = _class_sizes(train_df)
    if not all(sizes):
        return TreeEnsemble([TreeNode(tree_no=0, node_no=1, kind="leaf")])
    vocabularies = {
        vocabulary.feature: vocabulary for vocabulary in fit_vocabularies(train_df)
    }
    columns = {
        name: F.zeroifnull(F.col(name).try_cast("double")).alias(name)
        for name in FEATURES
    }
    for name, vocabulary in vocabularies.items():
        if vocabulary.slots > MAX_CATEGORY_VALUES:
            raise ValueError(
                f"{name} has {vocabulary.slots:,} values, too many for a category"
            )
        train_df = vocabulary.with_slot(train_df, f"{name}_slot")
        metadata = _nominal_metadata(max(2, vocabulary.slots))
        columns[name] = (
            F.col(f"{name}_slot").cast("double").alias(name, metadata=metadata)
        )

    features_df = _assemble_features(
        train_df.select(KEY, LABEL, *columns.values()), FEATURES
    )
    estimator = GBTClassifier(
        weightCol="weight",
        maxIter=settings.trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=max(
            settings.bins, *[vocabulary.slots for vocabulary in vocabularies.values()]
        ),
        seed=settings.seed,
    )
    examples = _prepare_training_data(
        features_df, sizes, preparation.tree_weight, boosting_tasks(sum(sizes))
    )
    if sum(sizes) <= MAX_MLLIB_BOOSTING_ROWS:
        trees = _extract_trees(train_df.sparkSession, estimator.fit(examples))
    else:
        booster = Booster(
            examples,
            *sizes,
            categories={
                FEATURES.index(name): v.slots for name, v in vocabularies.items()
            },
            bins=estimator.getMaxBins(),
            depth=settings.depth,
            min_leaf_rows=settings.min_leaf_rows,
            seed=settings.seed,
        )
        trees = booster.fit(settings.trees, settings.learning_rate)
    categories = {
        name: vocabulary.by_slot() for name, vocabulary in vocabularies.items()
    }
    return TreeEnsemble(_tree_nodes(trees, categories))


def boosting_tasks(rows: int) -> int:
    """Return the number of boosting tasks for the given training row count."""
    base_tasks = min(FEW_BOOSTING_TASKS, math.ceil(rows / ROWS_PER_TASK))
    return max(base_tasks, math.ceil(rows / MAX_ROWS_PER_BOOSTING_TASK))


def _class_sizes(train_df: DataFrame) -> _ClassSizes:
    balance = preparation.class_balance(train_df).first()
    return _ClassSizes(balance.accounts - balance.adopters, balance.adopters)


def _prepare_training_data(
    df: DataFrame,
    sizes: _ClassSizes,
    weight: Callable[[Column, Column], Column],
    num_partitions: int,
) -> DataFrame:
    """Return features, labels and weights for MLlib, evenly partitioned and checkpointed.

    If an executor is lost, its partitions are reread from the checkpoint. This also sets the
    checkpoint directory, which enables MLlib's own checkpointing during boosting.
    """
    sample_weight = weight(F.lit(float(sizes.negatives)), F.lit(float(sizes.positives)))
    return checkpointed(
        df.repartition(num_partitions, KEY)
        .sortWithinPartitions(KEY)
        .select(
            "features",
            F.col(LABEL).cast("double").alias("label"),
            sample_weight.alias("weight"),
        )
    )


def _linear_inputs(
    rows: DataFrame,
    scales: dict[str, preparation.Scale],
    vocabularies: Sequence[Vocabulary],
) -> DataFrame:
    rows = preparation.standardize(preparation.cast_flags_to_double(rows), scales)
    rows = rows.fillna(0.0, list(scales))
    index_cols = [f"{vocabulary.feature}_slot" for vocabulary in vocabularies]
    one_hot_cols = [f"{vocabulary.feature}_indicators" for vocabulary in vocabularies]
    for vocabulary, index_col in zip(vocabularies, index_cols):
        rows = vocabulary.with_slot(rows, index_col).withMetadata(
            index_col, _nominal_metadata(vocabulary.slots + 1)
        )
    # The dropped last index represents unseen values. The metadata saves the encoder a scan.
    encoder = OneHotEncoder(
        inputCols=index_cols, outputCols=one_hot_cols, dropLast=True
    )
    return _assemble_features(
        encoder.fit(rows).transform(rows), [*scales, *one_hot_cols]
    )


def _assemble_features(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        rows
    )


def _nominal_metadata(num_values: int) -> dict:
    """Build MLlib metadata marking a column as nominal, with indices 0 to `num_values - 1`."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


def _extract_trees(
    spark: SparkSession, model: GBTClassificationModel
) -> Iterator[Tree]:
    """Yield a fitted model's trees. Saving it is the only way to get node covers from Python."""
    model_path = output_folder(spark, None)
    model.save(model_path)
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    for tree_no, tree_weight in enumerate(model.treeWeights):
        tree, stack = {}, [(1, nodes[tree_no, 0])]
        while stack:
            node_no, node = stack.pop()
            if node.leftChild < 0:
                # MLlib's margin is half the log-odds.
                tree[node_no] = Node(
                    node.rawCount, value=2 * tree_weight * node.prediction
                )
                continue
            feature_index = node.split.featureIndex
            split_values = node.split.leftCategoriesOrThreshold
            if node.split.numCategories < 0:
                tree[node_no] = Node(
                    node.rawCount, feature=feature_index, threshold=split_values[0]
                )
            else:
                tree[node_no] = Node(
                    node.rawCount,
                    feature=feature_index,
                    codes=tuple(map(int, split_values)),
                )
            left = nodes[tree_no, node.leftChild]
            right = nodes[tree_no, node.rightChild]
            stack += [(2 * node_no, left), (2 * node_no + 1, right)]
        yield tree


def _tree_nodes(
    trees: Iterable[Tree], categories: dict[str, list[str | None]]
) -> Iterator[TreeNode]:
    """Yield nodes in their storage format, resolving feature and category indices to names."""
    for tree_no, tree in enumerate(trees):
        stack = [(1, 1)]
        while stack:
            node_no, source_no = stack.pop()
            node = tree[source_no]
            base_node = TreeNode(tree_no, node_no, "leaf", cover=node.cover)
            if node.feature is None:
                yield base_node._replace(leaf_value=node.value)
                continue
            feature = FEATURES[node.feature]
            left = 2 * source_no
            right = 2 * source_no + 1
            if feature in categories:
                # Stored trees route null and unseen values right. The right child must be the one
                # that received nulls in training or, if there were none, the one with more rows.
                values, left_codes = categories[feature], set(node.codes)
                has_null = values[-1] is None
                left_is_larger = tree[left].cover > tree[right].cover
                swap = len(values) - 1 in left_codes if has_null else left_is_larger
                left_values = tuple(
                    v for code, v in enumerate(values) if (code in left_codes) != swap
                )
                left, right = (right, left) if swap else (left, right)
                yield base_node._replace(
                    kind="category", feature=feature, categories=left_values
                )
            else:
                yield base_node._replace(
                    kind="numeric", feature=feature, threshold=node.threshold
                )
            stack += [(2 * node_no, left), (2 * node_no + 1, right)]
