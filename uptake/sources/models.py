"""Model persistence: trees are stored as a table of nodes, and other parameters as sidecar JSON."""

import json

from pyspark.sql import SparkSession

from uptake.features import NUMERIC_FEATURES
from uptake.operators.calibration import Calibration
from uptake.operators.reshape import constant_rows
from uptake.operators.scoring_model import ScoringModel
from uptake.operators.trees import TreeEnsemble, TreeNode
from uptake.sources import filesystem
from uptake.sources.replacing import current_path, replacing
from uptake.sources.tables import SCHEMAS, read_table, write_table

# The ensemble is sent to every task, so cap it at about 30 times the size that training produces.
MAX_NODES = 1_000_000

# Subfolder of an output folder that contains the model.
MODEL_FOLDER = "model"

_PARAMETERS = "parameters.json"


def read_trees(spark: SparkSession, folder: str) -> TreeEnsemble:
    """Read the ensemble from the folder's `tree_node` table."""
    df = read_table(spark, folder, "tree_node").select(*TreeNode._fields)
    nodes = df.take(MAX_NODES + 1)
    if len(nodes) > MAX_NODES:
        raise ValueError(f"the ensemble in {folder} has more than {MAX_NODES:,} nodes")
    return TreeEnsemble(TreeNode(*node) for node in nodes)


def write_model(spark: SparkSession, model: ScoringModel, folder: str) -> None:
    """Save a model, replacing any existing trees and parameters in a single commit."""
    nodes = [(node_id, *node) for node_id, node in enumerate(model.trees.nodes)]
    params = {"medians": model.medians, "calibration": model.calibration._asdict()}
    with replacing(spark, folder) as staging_path:
        write_table(
            constant_rows(spark, nodes, SCHEMAS["tree_node"]), staging_path, "tree_node"
        )
        filesystem.write_text(
            spark, f"{staging_path}/{_PARAMETERS}", json.dumps(params, indent=2)
        )


def has_model(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a model saved by `write_model`."""
    return filesystem.exists(spark, _parameters_path(spark, folder))


def read_model(spark: SparkSession, folder: str) -> ScoringModel:
    """Load a model saved by `write_model`. Raises if it is missing or incomplete."""
    text = filesystem.read_text(spark, _parameters_path(spark, folder))
    if not text:
        raise FileNotFoundError(f"no stored model in {folder}")
    params = json.loads(text)
    medians = params.get("medians", {})
    calibration = params.get("calibration", {})
    trees = read_trees(spark, current_path(spark, folder))
    missing = [name for name in NUMERIC_FEATURES if name not in medians]
    missing += [name for name in Calibration._fields if calibration.get(name) is None]
    if missing or not trees.nodes:
        raise ValueError(
            f"the model in {folder} lacks {', '.join(missing) or 'its trees'}"
        )
    return ScoringModel(medians, trees, Calibration(**calibration))


def _parameters_path(spark: SparkSession, folder: str) -> str:
    return current_path(spark, f"{current_path(spark, folder)}/{_PARAMETERS}")
