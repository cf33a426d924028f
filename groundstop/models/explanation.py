"""Decompose predictions into additive contributions per feature group."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.columns import (
    CALENDAR_FEATURES,
    INTERACTIONS,
    LAG_FEATURES,
    ROLLING_MEANS,
    WEATHER_FEATURES,
)
from groundstop.functions.numbers import snap_to_zero
from groundstop.models.tree_tables import SavedModel, build_model_input_struct

_FEATURES_BY_GROUP = {
    "weather_part": WEATHER_FEATURES,
    "calendar_part": CALENDAR_FEATURES,
    "lag_part": LAG_FEATURES,
    "rolling_part": ROLLING_MEANS,
    "interaction_part": INTERACTIONS,
}
CONTRIBUTION_COLUMNS = (*_FEATURES_BY_GROUP, "airport_part")


def explain(model: SavedModel, df: DataFrame) -> DataFrame:
    """Add `raw_prediction`, plus the `base_value` and `CONTRIBUTION_COLUMNS` that sum to it.

    A node's mean is the average leaf value of the rows passing through it. Each step along a
    decision path attributes the change in that mean to the split feature, so every contribution
    averages 0 over the input. Scans `df` twice.
    """
    means = _compute_node_means(model, df)
    group_by_feature = {
        name: i for i, names in enumerate(_FEATURES_BY_GROUP.values()) for name in names
    }
    # Any ungrouped input is an airport indicator, or a constant that never changes a node mean.
    node_groups = np.array(
        [
            group_by_feature.get(name, len(CONTRIBUTION_COLUMNS) - 1)
            for name in model.tested_names
        ]
    )
    output_cols = ["raw_prediction", *CONTRIBUTION_COLUMNS]

    @F.arrow_udf(", ".join(f"{name} double" for name in output_cols))
    def explain_batch(batch: pa.Array) -> pa.Array:
        chunks = [np.empty((0, len(output_cols)))]
        for path in model.paths(batch):
            contributions = np.zeros((len(path[0]), len(CONTRIBUTION_COLUMNS)))
            row_offsets = np.arange(0, contributions.size, len(CONTRIBUTION_COLUMNS))[
                :, None
            ]
            for node, child in pairwise(path):
                flat_indices = row_offsets + node_groups[node]
                deltas = means[child] - means[node]
                np.add.at(contributions.ravel(), flat_indices.ravel(), deltas.ravel())
            chunks.append(
                np.column_stack(
                    (model.leaf_values[path[-1]].sum(axis=1), contributions)
                )
            )
        return pa.StructArray.from_arrays(list(np.concatenate(chunks).T), output_cols)

    return df.withColumn(
        "_split", explain_batch.asNondeterministic()(build_model_input_struct(df))
    ).select(
        *df.columns,
        "_split.raw_prediction",
        snap_to_zero(F.lit(float(means[model.roots].sum()))).alias("base_value"),
        *(
            snap_to_zero(F.col(f"_split.{name}")).alias(name)
            for name in CONTRIBUTION_COLUMNS
        ),
    )


def _compute_node_means(model: SavedModel, df: DataFrame) -> np.ndarray:
    """Compute the mean leaf value of the rows passing through each node.

    Each task pre-aggregates by node, so the model size bounds the data shuffled and collected.
    """
    n_nodes = len(model.leaf_values)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        visits, totals = np.zeros((2, n_nodes))
        for path in (
            path for batch in batches for path in model.paths(batch.column(0))
        ):
            leaf_values = model.leaf_values[path[-1]].ravel()
            for level in path:
                np.add.at(visits, level.ravel(), 1.0)
                np.add.at(totals, level.ravel(), leaf_values)
        visited = np.flatnonzero(visits)
        yield pa.record_batch(
            {"node": visited, "visits": visits[visited], "total": totals[visited]}
        )

    partial_sums_df = df.select(build_model_input_struct(df)).mapInArrow(
        aggregate_partition, "node long, visits double, total double"
    )
    means_table = (
        partial_sums_df.groupBy("node")
        .agg((F.sum("total") / F.sum("visits")).alias("mean"))
        .toArrow()
    )
    means = np.zeros(n_nodes)
    means[means_table["node"].to_numpy()] = means_table["mean"].to_numpy()
    return means
