"""Fit one model per airport, all in a single stage.

A distributed fit per airport would launch millions of tiny jobs. An airport has at most 8,784 rows
per year regardless of traffic, so each model is fitted locally in the task that receives its rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from groundstop.columns import AIRPORT_HOUR_KEY, LABEL
from groundstop.config import DEFAULTS, Boosting
from groundstop.operators.ordering import exact_fraction

_BINS = 32
_PREDICTIONS_SCHEMA = (
    f"airport_code string, hour_ts timestamp_ntz, n_train bigint, {LABEL} double, "
    "baseline_prediction double, raw_prediction double"
)


def _quantile_bins(values: np.ndarray, n_train: int) -> np.ndarray:
    edges = np.quantile(values[:n_train], np.arange(1, _BINS) / _BINS, axis=0)
    return np.column_stack([np.searchsorted(*pair) for pair in zip(edges.T, values.T)])


def _fit_predict_tree(
    bins: np.ndarray, residuals: np.ndarray, boosting: Boosting
) -> np.ndarray:
    """Fit a tree on the first `len(residuals)` rows and return predictions for all rows."""
    n_train = len(residuals)
    n_features = bins.shape[1]
    depth = boosting.max_depth
    node = np.zeros(len(bins), dtype=np.int64)
    for level in range(depth):
        shape = (2**level, n_features, _BINS)
        flat_indices = (
            (node[:n_train, None] * n_features + np.arange(n_features)) * _BINS
            + bins[:n_train]
        ).ravel()
        n_left = (
            np.bincount(flat_indices, None, np.prod(shape)).reshape(shape).cumsum(2)
        )
        left_sum = (
            np.bincount(flat_indices, residuals.repeat(n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
        )
        n_right = n_left[..., -1:] - n_left
        right_sum = left_sum[..., -1:] - left_sum

        split_scores = left_sum**2 / n_left.clip(1) + right_sum**2 / n_right.clip(1)
        is_valid = np.minimum(n_left, n_right) >= boosting.min_leaf_rows
        # Splitting after the last bin is a no-op, so it is always valid.
        is_valid[..., -1] = True
        feature, split_bin = np.divmod(
            np.where(is_valid, split_scores, -1).reshape(2**level, -1).argmax(1), _BINS
        )
        node = 2 * node + (bins[np.arange(len(bins)), feature[node]] > split_bin[node])

    leaf_sizes = np.bincount(node[:n_train], None, 2**depth)
    return (np.bincount(node[:n_train], residuals, 2**depth) / leaf_sizes.clip(1))[node]


def fit_predict_boosted_trees(
    values: np.ndarray, labels: np.ndarray, boosting: Boosting
) -> np.ndarray:
    """Fit on the first `len(labels)` rows and return predictions for the remaining rows."""
    n_train = len(labels)
    bins = _quantile_bins(values, n_train)
    predictions = np.full(len(values), labels.mean())
    for _ in range(boosting.rounds):
        residuals = labels - predictions[:n_train]
        predictions += boosting.learning_rate * _fit_predict_tree(
            bins, residuals, boosting
        )
    return predictions[n_train:]


def _fit_predict_airport(
    features: list[str],
    boosting: Boosting,
    train_fraction: float,
    airport_pdf: pd.DataFrame,
) -> pd.DataFrame:
    airport_pdf = airport_pdf.sort_values("hour_ts")
    n_train = int(len(airport_pdf) * exact_fraction(train_fraction))
    test_pdf = airport_pdf.iloc[n_train:][[*AIRPORT_HOUR_KEY, LABEL]].assign(
        n_train=n_train
    )
    if n_train == 0:
        return test_pdf.assign(baseline_prediction=None, raw_prediction=None)
    labels = airport_pdf[LABEL].to_numpy()[:n_train]
    predictions = fit_predict_boosted_trees(
        airport_pdf[features].to_numpy(float), labels, boosting
    )
    return test_pdf.assign(
        baseline_prediction=labels.mean(), raw_prediction=predictions
    )


def predict_per_airport(
    df: DataFrame,
    features: list[str],
    boosting: Boosting,
    train_fraction: float = DEFAULTS.train_fraction,
) -> DataFrame:
    """Train a model on each airport's earlier hours and predict its held-out later hours."""

    def fit_predict(airport_pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_predict_airport(features, boosting, train_fraction, airport_pdf)

    airport_groups = df.select(*AIRPORT_HOUR_KEY, *features, LABEL).groupBy(
        "airport_code"
    )
    return airport_groups.applyInPandas(fit_predict, _PREDICTIONS_SCHEMA)
