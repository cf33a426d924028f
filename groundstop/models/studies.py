"""Experiments on the disruption model. Independent fits run concurrently on the cluster."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product
from math import inf, sqrt

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from groundstop.columns import (
    AIRPORT_HOUR_KEY,
    CALENDAR_FEATURES,
    LABEL,
    WEATHER_FEATURES,
)
from groundstop.config import Boosting
from groundstop.models.boosting import DisruptionModel, fit_model, fit_models
from groundstop.models.evaluation import error_summary
from groundstop.operators.training import ModelInputs, TrainingSet
from groundstop.session import run_concurrently, create_small_dataframe

TUNED_DEPTHS = (3, 6)
TUNED_RATE_PERCENTS = (5, 10)


def predict_with_baseline(model: DisruptionModel, rows: DataFrame) -> DataFrame:
    """Return the label, model prediction and baseline prediction (the mean training label)."""
    baseline = F.lit(model.labels.mean).cast("double").alias("baseline_prediction")
    return model.predict(rows).select(
        *AIRPORT_HOUR_KEY, LABEL, baseline, "raw_prediction"
    )


def _evaluate_model(model: DisruptionModel, rows: DataFrame) -> Row:
    return model.predict(rows).agg(*error_summary(model.labels)).first()


def _fit_and_evaluate(
    training: TrainingSet, inputs: ModelInputs, boosting: Boosting
) -> Row:
    return _evaluate_model(fit_model(training.train, inputs, boosting), training.test)


def _argmin_error(errors: Sequence[float | None]) -> int:
    return min(
        range(len(errors)), key=lambda i: inf if errors[i] is None else errors[i]
    )


def _backtest_year(
    training: TrainingSet, boosting: Boosting, test_year: int
) -> DataFrame:
    year = F.year("hour_ts")
    model = fit_model(training.rows.filter(year < test_year), training.inputs, boosting)
    return predict_with_baseline(model, training.rows.filter(year == test_year)).select(
        *AIRPORT_HOUR_KEY,
        year.alias("test_year"),
        F.lit(model.labels.n_rows).cast("bigint").alias("n_train"),
        LABEL,
        "baseline_prediction",
        "raw_prediction",
    )


def yearly_backtest(training: TrainingSet, boosting: Boosting) -> DataFrame:
    """Predict each year after the first using a model trained on all preceding years."""
    years = sorted(
        year for (year,) in training.rows.select(F.year("hour_ts")).distinct().collect()
    )
    if len(years) < 2:
        return _backtest_year(
            replace(training, rows=training.rows.limit(0)), boosting, 0
        )
    jobs = [partial(_backtest_year, training, boosting, year) for year in years[1:]]
    return reduce(
        DataFrame.unionByName, run_concurrently(training.rows.sparkSession, jobs)
    )


def weather_ablation(training: TrainingSet, boosting: Boosting) -> DataFrame:
    """Compare test errors with no weather, current weather, and current plus past weather."""
    spark = training.rows.sparkSession
    variants = {
        "no_weather": replace(training.inputs, features=CALENDAR_FEATURES),
        "current_weather": replace(
            training.inputs, features=(*WEATHER_FEATURES, *CALENDAR_FEATURES)
        ),
        "all": training.inputs,
    }
    jobs = [
        partial(_fit_and_evaluate, training, inputs, boosting)
        for inputs in variants.values()
    ]
    rows = [
        (
            name,
            len(inputs.names),
            metrics.n_rows,
            metrics.label_std,
            metrics.rmse,
            metrics.r2,
        )
        for (name, inputs), metrics in zip(
            variants.items(), run_concurrently(spark, jobs)
        )
    ]
    return create_small_dataframe(
        spark,
        rows,
        "feature_set string, n_features int, n_test bigint, label_std double, "
        "rmse double, r2 double",
    )


def tune_hyperparameters(
    training: TrainingSet,
    boosting: Boosting,
    depths: Sequence[int] = TUNED_DEPTHS,
    rate_percents: Sequence[int] = TUNED_RATE_PERCENTS,
) -> DataFrame:
    """Grid search depth and learning rate by test RMSE. Ties favor lower depth, then lower rate."""
    spark = training.rows.sparkSession
    n_train = training.train.count()
    grid = sorted(product(depths, rate_percents))
    configs = [
        replace(boosting, max_depth=d, learning_rate=rate / 100) for d, rate in grid
    ]
    models = fit_models(training.train, training.inputs, configs)
    results = run_concurrently(
        spark, [partial(_evaluate_model, model, training.test) for model in models]
    )
    best_idx = _argmin_error([metrics.rmse for metrics in results])
    rows = [
        (
            *grid[i],
            n_train,
            metrics.n_rows,
            metrics.baseline_rmse,
            metrics.rmse,
            i == best_idx,
        )
        for i, metrics in enumerate(results)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "max_depth int, rate_percent int, n_train bigint, n_test bigint, "
        "baseline_rmse double, rmse double, is_best boolean",
    )


def _staged_errors(model: DisruptionModel, rows: DataFrame) -> list[float]:
    staged_mse = model.trees.evaluateEachIteration(model.with_vectors(rows), "squared")
    return [sqrt(mse) for mse in staged_mse]


def feature_importance(training: TrainingSet, boosting: Boosting) -> DataFrame:
    """Rank features by their share of the reduction in training error.

    MLlib's built-in importances ignore the learning rate, which overweights the noise fitted by
    later trees. Here each tree is weighted by its actual error reduction.
    """
    model = fit_model(training.train, training.inputs, boosting)
    names = model.inputs.names
    feature_gains = np.zeros(len(model.inputs.names))
    if model.trees is not None:
        tree_gains = np.clip(model.error_drops, 0, None)
        feature_gains = tree_gains @ [
            tree.featureImportances.toArray() for tree in model.trees.trees
        ]
    importances = (feature_gains / (feature_gains.sum() or 1.0)).tolist()
    ranking = sorted(range(len(names)), key=lambda i: -importances[i])
    return create_small_dataframe(
        training.rows.sparkSession,
        [(names[i], i, importances[i], rank) for rank, i in enumerate(ranking, 1)],
        "feature_name string, feature_pos int, importance double, importance_rank int",
    )


def boosting_curve(training: TrainingSet, model: DisruptionModel) -> DataFrame:
    """Compute train and test RMSE after each boosting round, in one pass per split."""
    rows = []
    if model.trees is not None:
        counts = (model.labels.n_rows, training.test.count())
        train_rmse = _staged_errors(model, training.train)
        test_rmse = _staged_errors(model, training.test)
        best_idx = _argmin_error(test_rmse)
        rows = [
            (i + 1, *counts, train_rmse[i], test_rmse[i], i == best_idx)
            for i in range(len(train_rmse))
        ]
    return create_small_dataframe(
        training.rows.sparkSession,
        rows,
        "n_rounds int, n_train bigint, n_test bigint, train_rmse double, test_rmse double, "
        "is_best boolean",
    )
