"""Convert fitted trees to an MLlib model for inference and persistence."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from groundstop.columns import LABEL
from groundstop.config import Boosting
from groundstop.models.histograms import Tree
from groundstop.session import scratch_folder, create_small_dataframe

_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
_WEIGHTS_SCHEMA = "treeID int, metadata string, weights double"


def as_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    edges: Sequence[np.ndarray],
    n_inputs: int,
    boosting: Boosting,
) -> GBTRegressionModel:
    """Write the trees in MLlib's format and load them as a model. Node impurity is set to NaN."""
    tree_params = {
        "labelCol": LABEL,
        "impurity": "variance",
        "maxDepth": boosting.max_depth,
        "minInstancesPerNode": boosting.min_leaf_rows,
        "seed": boosting.seed,
    }

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": f"{class_name}_{uuid.uuid4().hex}",
                "paramMap": params,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    gbt_params = {"maxIter": boosting.rounds, "stepSize": float(boosting.learning_rate)}
    model_metadata = build_metadata(
        "GBTRegressionModel",
        tree_params | gbt_params,
        numFeatures=n_inputs,
        numTrees=len(trees),
    )
    tree_metadata = build_metadata("DecisionTreeRegressionModel", tree_params)
    weights = [
        (tree_id, tree_metadata, tree.weight) for tree_id, tree in enumerate(trees)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _iter_nodes(tree, edges)
    ]
    with scratch_folder(spark) as folder:
        create_small_dataframe(spark, [(model_metadata,)], "value string").coalesce(
            1
        ).write.text(f"{folder}/metadata")
        create_small_dataframe(spark, weights, _WEIGHTS_SCHEMA).coalesce(
            1
        ).write.parquet(f"{folder}/treesMetadata")
        create_small_dataframe(spark, nodes, _NODES_SCHEMA).write.parquet(
            f"{folder}/data"
        )
        return GBTRegressionModel.load(folder)


def _iter_nodes(tree: Tree, edges: Sequence[np.ndarray]) -> Iterator[tuple]:
    """Yield a tree's nodes as MLlib `nodeData` tuples, with IDs assigned in depth-first order."""
    node_ids = {
        node: node_id for node_id, node in enumerate(sorted(tree.sizes, key=bin))
    }
    for node, node_id in node_ids.items():
        split_fields = (-1.0, -1, -1, (-1, [], -1))
        if node in tree.splits:
            column, bin_idx = tree.splits[node]
            is_numeric = column < len(edges)
            split = (
                (column, [edges[column][bin_idx]], -1)
                if is_numeric
                else (column + bin_idx, [0], 2)
            )
            split_fields = (
                tree.gains[node],
                node_ids[2 * node],
                node_ids[2 * node + 1],
                split,
            )
        size, mean = tree.sizes[node], tree.means[node]
        yield node_id, mean, np.nan, [size, size * mean, np.nan], size, *split_fields
