"""The disruption index: the first principal component of the standardised hourly metrics.

Fitting takes a single aggregation to a 3x3 correlation matrix. Applying the index is a projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.columns import LABEL, METRICS, Z_SCORES
from groundstop.functions.statistics import correlation, deviation
from groundstop.functions.times import time_literal
from groundstop.session import broadcast_if_small, checkpoint, create_small_dataframe

IMPUTATION_PASSES = 10

_NUM_METRICS = len(METRICS)
_LOADING_TOLERANCE = 1e-12
_NULL_METRICS = (None,) * _NUM_METRICS


@dataclass(frozen=True)
class IndexState:
    """Fitted index parameters per metric. Values are None if there were no complete hours."""

    n_hours: int = 0
    means: Sequence[float | None] = _NULL_METRICS
    deviations: Sequence[float | None] = _NULL_METRICS
    loadings: Sequence[float | None] = _NULL_METRICS
    eigenvalue: float | None = None


def is_complete() -> Column:
    """Check that all three metrics are non-null. A fully cancelled hour, for example, has no delay."""
    has_delay, has_cancelled, has_diverted = map(F.isnotnull, METRICS)
    return has_delay & has_cancelled & has_diverted


def in_base_period(end: date) -> Column:
    """Check that an hour is eligible for fitting: complete and earlier than `end`."""
    return is_complete() & (F.col("hour_ts") < time_literal(end))


def _to_symmetric_matrix(upper_triangle: Sequence[float]) -> np.ndarray:
    matrix = np.zeros((_NUM_METRICS, _NUM_METRICS))
    matrix[np.triu_indices(_NUM_METRICS)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def first_principal_component(matrix: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue and its unit eigenvector, with first non-zero entry positive."""
    if not matrix.any():
        return 0.0, np.zeros(len(matrix))
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    vector = eigenvectors[:, -1]
    is_nonzero = np.abs(vector) > _LOADING_TOLERANCE
    return float(eigenvalues[-1]), np.where(
        is_nonzero, vector * np.sign(vector[is_nonzero][0]), 0.0
    )


def _compute_moments(metrics: DataFrame, *group_cols: str) -> DataFrame:
    pairs = combinations_with_replacement(METRICS, 2)
    correlations = [F.coalesce(correlation(x, y), F.lit(0.0)) for x, y in pairs]
    return (
        metrics.where(is_complete())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_hours"),
            F.array(*map(F.avg, METRICS)).alias("means"),
            F.array(*map(deviation, METRICS)).alias("deviations"),
            F.array(*correlations).alias("correlations"),
        )
    )


def _literals(values: Sequence[float | None]) -> list[Column]:
    return [F.lit(value).cast("double") for value in values]


def _array_elements(array: Column) -> list[Column]:
    return [array[i] for i in range(_NUM_METRICS)]


def _z_scores(means: Sequence[Column], stddevs: Sequence[Column]) -> list[Column]:
    """Compute z-scores, using 0 for metrics that are null or had zero variance in the fit."""
    return [
        F.coalesce(F.try_divide(F.col(metric) - mean, stddev), F.lit(0.0))
        for metric, mean, stddev in zip(METRICS, means, stddevs)
    ]


def _dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    return sum(a * b for a, b in zip(left, right))


def fit_index(metrics: DataFrame) -> IndexState:
    """Fit the index on complete hours, weighted equally regardless of flight count."""
    moments = _compute_moments(metrics).first()
    if moments.n_hours == 0:
        return IndexState()
    eigenvalue, loadings = first_principal_component(
        _to_symmetric_matrix(moments.correlations)
    )
    return IndexState(
        moments.n_hours,
        moments.means,
        moments.deviations,
        loadings.tolist(),
        eigenvalue,
    )


def standardize(metrics: DataFrame, state: IndexState) -> DataFrame:
    """Add the three z-scores."""
    z_scores = _z_scores(_literals(state.means), _literals(state.deviations))
    return metrics.withColumns(dict(zip(Z_SCORES, z_scores)))


def apply_index(metrics: DataFrame, state: IndexState) -> DataFrame:
    """Add the index to every hour, including incomplete ones. The index is not rescaled."""
    z_scores = _z_scores(_literals(state.means), _literals(state.deviations))
    return metrics.withColumn(LABEL, _dot(z_scores, _literals(state.loadings)))


def describe_index(spark: SparkSession, state: IndexState) -> DataFrame:
    """Return the fitted parameters as one row per metric, with the explained variance ratio."""
    n_varying = sum(map(bool, state.deviations))
    explained_ratio = state.eigenvalue / n_varying if n_varying else None
    rows = [
        (metric, state.n_hours, *values, state.eigenvalue, explained_ratio)
        for metric, *values in zip(
            METRICS, state.means, state.deviations, state.loadings
        )
    ]
    return create_small_dataframe(
        spark,
        rows if state.n_hours else [],
        "metric string, n_hours bigint, metric_mean double, metric_std double, "
        "loading double, eigenvalue double, explained_share double",
    )


def _compute_loadings(correlations: pd.Series) -> pd.Series:
    return correlations.map(
        lambda triangle: first_principal_component(_to_symmetric_matrix(triangle))[1]
    )


def index_per_group(metrics: DataFrame, group_col: str) -> DataFrame:
    """Fit and apply a separate index for each value of `group_col`. Reads `metrics` twice."""
    loadings = F.pandas_udf(_compute_loadings, "array<double>")("correlations").alias(
        "loadings"
    )
    states_df = checkpoint(
        _compute_moments(metrics, group_col).select(
            group_col, "means", "deviations", loadings
        )
    )
    z_scores = _z_scores(
        _array_elements(F.col("means")), _array_elements(F.col("deviations"))
    )
    index = _dot(z_scores, _array_elements(F.col("loadings"))).alias(LABEL)
    return metrics.join(broadcast_if_small(states_df), group_col, "left").select(
        *metrics.columns, index
    )


def _fit_imputation_weights(gram_matrices: np.ndarray, n_iterations: int) -> np.ndarray:
    """Fit the weights that map initial z-scores to the final index, per missingness pattern.

    Within a pattern, the current z-scores are always a linear transform of the initial ones, so
    iterating needs only each pattern's Gram matrix (sums of products), not the rows.
    """
    patterns = np.arange(len(gram_matrices))
    is_missing = (patterns[:, None] >> np.arange(_NUM_METRICS) & 1).astype(bool)
    transforms = np.tile(np.eye(_NUM_METRICS), (len(gram_matrices), 1, 1))
    weights = np.zeros(is_missing.shape)
    for _ in range(n_iterations):
        _, loadings = first_principal_component(
            (transforms @ gram_matrices @ transforms.transpose(0, 2, 1)).sum(axis=0)
        )
        weights = loadings @ transforms
        transforms = np.where(
            is_missing[:, :, None], loadings[:, None] * weights[:, None, :], transforms
        )
    return weights


def imputed_index(
    standardized_df: DataFrame, n_iterations: int = IMPUTATION_PASSES
) -> DataFrame:
    """Add `n_imputed` and an index that uses iterative PCA imputation instead of mean imputation.

    Each iteration fits the loadings, computes the index and sets the missing z-scores to the index
    times their loading. All iterations share a single aggregation.
    """
    is_missing = [F.isnull(metric).cast("int") for metric in METRICS]
    null_mask = sum(flag * 2**i for i, flag in enumerate(is_missing))
    sums = [
        F.sum(F.col(x) * F.col(y))
        for x, y in combinations_with_replacement(Z_SCORES, 2)
    ]

    gram_matrices = np.zeros((2**_NUM_METRICS, _NUM_METRICS, _NUM_METRICS))
    for pattern, triangle in (
        standardized_df.groupBy(null_mask).agg(F.array(*sums)).collect()
    ):
        gram_matrices[pattern] = _to_symmetric_matrix(triangle)

    weights = F.lit(_fit_imputation_weights(gram_matrices, n_iterations).tolist())[
        null_mask
    ]
    index = _dot([F.col(name) for name in Z_SCORES], _array_elements(weights))
    return standardized_df.withColumns({"n_imputed": sum(is_missing), LABEL: index})
