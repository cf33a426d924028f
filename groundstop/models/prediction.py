"""Vectorized batch inference using an array representation of an MLlib tree ensemble.

MLlib searches a row's sparse vector again at every node. The trees share most of their split
conditions, so each distinct one is evaluated once per row here, and nodes look up the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from groundstop.session import scratch_folder

# Rows and trees per traversal chunk, small enough for their arrays to stay in the CPU cache.
_ROWS, _TREES = 256, 64


class TreeArrays:
    """An ensemble as flat arrays, from nodes sorted by tree and ID. A leaf is its own child."""

    def __init__(self, nodes: pa.Table) -> None:
        ids, left, right, feature_indices, thresholds, values = (
            column.to_numpy() for column in nodes.columns
        )
        is_leaf, positions = left < 0, np.arange(len(ids))
        children = np.where(
            is_leaf, positions, positions - ids + np.array([left, right])
        ).T
        splits, split_indices = np.unique(
            np.c_[feature_indices.clip(0), thresholds], axis=0, return_inverse=True
        )
        self._inputs, self._columns = np.unique(
            splits[:, 0].astype(int), return_inverse=True
        )
        self._limits = splits[:, 1:]

        # Each node has two slots, one per branch, so descending takes one addition and one lookup.
        self._roots = 2 * positions[ids == 0]
        self._children = 2 * children.ravel()
        self._first_answers = _ROWS * split_indices.repeat(2)
        self._values = values.repeat(2)
        self._depth, level = 0, positions[ids == 0]
        while not is_leaf[level].all():
            self._depth = self._depth + 1
            level = children[level[~is_leaf[level]]].ravel()

    @classmethod
    def of(cls, spark: SparkSession, model: GBTRegressionModel) -> TreeArrays:
        """Save the model and read its nodes back, since MLlib does not expose them to Python."""
        # MLlib goes left if a numeric value is <= the threshold, or if an indicator equals it.
        threshold = F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0))
        left_if_set = (F.col("split.numCategories") > 0) & (threshold == 1)
        with scratch_folder(spark) as folder:
            model.save(f"{folder}/trees")
            mllib_nodes_df = spark.read.parquet(f"{folder}/trees/data").select(
                "treeID", "nodeData.*"
            )
            weights_df = spark.read.parquet(f"{folder}/trees/treesMetadata")
            nodes_df = mllib_nodes_df.join(
                weights_df.toDF("treeID", "about", "weight"), "treeID"
            ).select(
                "treeID",
                "id",
                F.when(left_if_set, F.col("rightChild")).otherwise(F.col("leftChild")),
                F.when(left_if_set, F.col("leftChild")).otherwise(F.col("rightChild")),
                "split.featureIndex",
                F.when(left_if_set, 0.0).otherwise(threshold),
                F.col("prediction") * F.col("weight"),
            )
            sorted_nodes = nodes_df.toArrow().sort_by(
                [("treeID", "ascending"), ("id", "ascending")]
            )
        return cls(sorted_nodes.drop_columns("treeID"))

    def prediction(self, features_col: str) -> Column:
        """Return the weighted sum of leaf values for a column of dense or sparse vectors."""

        @F.arrow_udf("double")
        def predict_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self._predict(batch))

        # Nondeterministic, so a later filter on the score is not pushed down, rerunning the UDF.
        return predict_batch.asNondeterministic()(F.unwrap_udt(features_col))

    def _predict(self, vectors: pa.StructArray) -> np.ndarray:
        rows, feature_indices, values = _entries(vectors)
        is_split_feature = np.isin(feature_indices, self._inputs)
        rows = rows[is_split_feature]
        values = values[is_split_feature]
        columns = self._inputs.searchsorted(feature_indices[is_split_feature])

        predictions = np.empty(len(vectors))
        for start in range(0, len(predictions), _ROWS):
            chunk = slice(*rows.searchsorted([start, start + _ROWS]))
            matrix = np.zeros((len(self._inputs), _ROWS))
            matrix[columns[chunk], rows[chunk] - start] = values[chunk]
            predictions[start : start + _ROWS] = self._walk(matrix)[
                : len(predictions) - start
            ]
        return predictions

    def _walk(self, matrix: np.ndarray) -> np.ndarray:
        """Score one chunk, padded to a fixed width so equal rows are summed in the same order."""
        goes_right = ~(matrix.take(self._columns, axis=0) <= self._limits)
        rows = np.arange(_ROWS)
        predictions = np.zeros(_ROWS)
        for start in range(0, len(self._roots), _TREES):
            nodes = self._roots[start : start + _TREES, None].repeat(_ROWS, axis=1)
            for _ in range(self._depth):
                decision_indices = self._first_answers.take(nodes)
                decision_indices += rows
                nodes += goes_right.take(decision_indices)
                nodes = self._children.take(nodes)
            predictions += self._values.take(nodes).sum(axis=0)
        return predictions


def _entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return stored entries in COO form (row, position, value). Dense vectors store no indices."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    lengths = values.value_lengths().to_numpy()
    rows = np.arange(len(vectors)).repeat(lengths)
    positions = np.arange(len(rows)) - (lengths.cumsum() - lengths)[rows]
    positions[indices.is_valid().to_numpy(zero_copy_only=False)[rows]] = (
        indices.flatten()
    )
    return rows, positions, values.flatten().to_numpy()
