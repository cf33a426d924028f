"""Saved models: regression trees stored as two tables, independent of the training library.

Nodes are sent to tasks as arrays, and batches of rows traverse all trees one level at a time.
Scoring is therefore a projection with the same plan for every model, and also supports streaming.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.columns import AIRPORT_PREFIX
from groundstop.config import DEFAULTS
from groundstop.errors import GroundstopError, MissingInputError, SizeLimitError
from groundstop.models.base import Model
from groundstop.operators.scenarios import ALL_FEATURES, model_input
from groundstop.session import collect_bounded
from groundstop.sources.schemas import MODEL_FEATURES, MODEL_NODES
from groundstop.sources.tables import read_table

MAX_INPUTS = 100_000

# Number of (row, tree) pairs traversed at once, sized so that the arrays fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 1 << 15
_BELOW, _OTHER, _MISSING = range(3)


def load_input_names(spark: SparkSession, model_dir: str) -> list[str]:
    """Load the saved model's input names, ordered by feature position."""
    rows = collect_bounded(
        read_table(spark, model_dir, MODEL_FEATURES), MAX_INPUTS, "model inputs"
    )
    return [row.feature_name for row in sorted(rows, key=lambda row: row.feature_pos)]


def build_model_input_struct(df: DataFrame) -> Column:
    """Pack all features and the airport code into the struct that `SavedModel.paths` expects."""
    features = (model_input(name, df.columns).alias(name) for name in ALL_FEATURES)
    return F.struct(*features, "airport_code")


class SavedModel(Model):
    """A tree ensemble built from `model_nodes` rows. Nodes are indexed in `node_id` order."""

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by("node_id")
        self.tested_names: list[str] = nodes["feature_name"].to_pylist()
        self.leaf_values = nodes["leaf_value"].to_numpy()
        self.roots = np.flatnonzero(nodes["is_root"].to_numpy())
        child_ids = [
            nodes[name].to_numpy() for name in ("below_id", "other_id", "missing_id")
        ]
        children = np.searchsorted(
            nodes["node_id"].to_numpy(), np.column_stack(child_ids)
        )
        is_leaf = nodes["is_leaf"].to_numpy()
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
        self._depth = _depth(self.roots, children, is_leaf)

        # Express each split as low <= value < high. One-hot indicators all read the airport index,
        # so thousands share one column. Unrecognised inputs are treated as unknown airports.
        self._airports = sorted(
            name.removeprefix(AIRPORT_PREFIX)
            for name in set(self.tested_names)
            if name and name.startswith(AIRPORT_PREFIX)
        )
        indicators = [AIRPORT_PREFIX + code for code in self._airports]
        airport_idx = _lookup_indices(
            nodes["feature_name"], indicators, len(indicators)
        )
        self._column = _lookup_indices(
            nodes["feature_name"], ALL_FEATURES, len(ALL_FEATURES)
        )
        is_feature = self._column < len(ALL_FEATURES)
        threshold = nodes["threshold"].to_numpy()
        self._low = np.where(is_feature, -np.inf, airport_idx)
        self._high = np.where(is_feature, threshold, airport_idx + 1)
        child_if_set, child_if_unset = (
            np.where(value < threshold, children[:, _BELOW], children[:, _OTHER])
            for value in (1, 0)
        )
        indicator_children = np.column_stack(
            (child_if_set, child_if_unset, child_if_unset)
        )
        self._children = np.where(
            is_feature[:, None], children, indicator_children
        ).ravel()

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        max_nodes: int = DEFAULTS.max_model_nodes,
    ) -> SavedModel:
        """Load a model from the `model_nodes` table in `model_dir`."""
        nodes = read_table(spark, model_dir, MODEL_NODES).limit(max_nodes + 1).toArrow()
        if not len(nodes):
            raise MissingInputError(f"The saved model in {model_dir} has no trees.")
        if len(nodes) > max_nodes:
            raise SizeLimitError(
                f"The model has over {max_nodes:,} nodes; raise max_model_nodes."
            )
        return cls(nodes)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `raw_prediction`, the sum of one leaf value per tree. Features may be null."""

        @F.arrow_udf("double")
        def sum_leaf_values(batch: pa.Array) -> pa.Array:
            sums = [
                self.leaf_values[path[-1]].sum(axis=1) for path in self.paths(batch)
            ]
            return pa.array(np.concatenate([[], *sums]))

        # Nondeterministic to prevent pushdown of score filters, which would evaluate the UDF again.
        return df.withColumn(
            "raw_prediction",
            sum_leaf_values.asNondeterministic()(build_model_input_struct(df)),
        )

    def paths(self, batch: pa.StructArray) -> Iterator[list[np.ndarray]]:
        """Yield decision paths per input chunk: one (row, tree) array of node indices per level."""
        *features, airport_codes = batch.flatten()
        columns = [feature.to_numpy(zero_copy_only=False) for feature in features]
        matrix = np.column_stack(
            (*columns, _lookup_indices(airport_codes, self._airports, -1))
        )
        chunk_size = _TRAVERSAL_BATCH_SIZE // len(self.roots) + 1
        for start in range(0, len(matrix), chunk_size):
            chunk = matrix[start : start + chunk_size]
            row_offsets = np.arange(0, chunk.size, chunk.shape[1])[:, None]
            path = [np.tile(self.roots, (len(chunk), 1))]
            for _ in range(self._depth):
                node = path[-1]
                value = chunk.take(row_offsets + self._column.take(node))
                out_of_range = (value < self._low.take(node)) | (
                    value >= self._high.take(node)
                )
                path.append(
                    self._children.take(
                        3 * node + out_of_range + _MISSING * np.isnan(value)
                    )
                )
            yield path


def _lookup_indices(values: pa.Array, names: Sequence[str], default: int) -> np.ndarray:
    return (
        pc.index_in(values, pa.array(names, values.type)).fill_null(default).to_numpy()
    )


def _depth(roots: np.ndarray, children: np.ndarray, is_leaf: np.ndarray) -> int:
    level = roots
    for depth in range(len(children)):
        if is_leaf[level].all():
            return depth
        level = np.unique(children[level[~is_leaf[level]]])
    raise GroundstopError("The saved model has a path that never reaches a leaf.")
