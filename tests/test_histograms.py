"""Trees grown from histograms equal MLlib's, at a cost per row that no airport adds to."""

import io
import pickle
import socket
from collections import Counter

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F

from groundstop.columns import LABEL
from groundstop.config import Boosting
from groundstop.models import histograms, studies
from groundstop.models.boosting import fit_model
from groundstop.operators.training import ModelInputs, TrainingSet
from groundstop.session import create_small_dataframe
from tests.support import at, sorted_rows

FEATURES = ["x", "y", "z"]
AIRPORTS = ["AAA", "BBB", "CCC", "DDD"]
N_ROWS = 3000


@pytest.fixture(scope="module")
def table(spark):
    chance = np.random.default_rng(2)
    x, y, noise = chance.normal(size=(3, N_ROWS))
    z = chance.integers(0, 5, N_ROWS)
    codes = chance.choice([*AIRPORTS, "unlisted"], N_ROWS)
    labels = x * (z > 2) + np.abs(y) + 2 * (codes == "CCC") + noise / 3
    rows = zip(codes, map(at, range(N_ROWS)), x, y, z, labels)
    columns = "airport_code string, hour_ts timestamp_ntz, x double, y double, z int"
    return create_small_dataframe(spark, rows, f"{columns}, {LABEL} double")


def with_call_counter(function, calls: Counter):
    def counted(*args, **kwargs):
        calls[function.__name__] += 1
        return function(*args, **kwargs)

    return counted


def test_the_trees_are_those_that_mllib_grows(table):
    fitted = fit_model(table, ModelInputs(FEATURES, AIRPORTS), Boosting(rounds=3))
    rows = fitted.with_vectors(fitted.predict(table))
    # MLlib fits each tree to twice the residual, so half the step gives the same rate.
    regressor = GBTRegressor(
        labelCol=LABEL, maxIter=3, stepSize=0.025, maxDepth=6, minInstancesPerNode=30
    )
    other = regressor.fit(rows)
    own, expected = zip(
        *sorted_rows(other.transform(rows), "raw_prediction", "prediction")
    )
    assert own == pytest.approx(expected, abs=1e-9)
    errors = [
        trees.evaluateEachIteration(rows, "squared") for trees in (fitted.trees, other)
    ]
    assert errors[0] == pytest.approx(errors[1])


def test_rows_take_no_more_room_among_thousands_of_airports(table):
    edges = histograms.bin_edges(table, FEATURES, N_ROWS, seed=1)

    def room(airports: list[str]) -> int:
        inputs = ModelInputs(FEATURES, airports)
        blocks = histograms.binned_blocks(
            table, inputs, edges, N_ROWS, unit=1.0
        ).collect()
        assert sum(len(block.residuals) for block in blocks) == N_ROWS
        return len(pickle.dumps(blocks))

    assert room([*AIRPORTS, *map(str, range(4000))]) == room(AIRPORTS) < 16 * N_ROWS


def test_a_tree_takes_fewer_jobs_than_it_has_levels(spark, table, monkeypatch):
    calls = Counter()
    cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())
    for name in ("reduce", "persist"):
        monkeypatch.setattr(RDD, name, with_call_counter(getattr(RDD, name), calls))
    fitted = fit_model(
        table, ModelInputs(FEATURES, AIRPORTS), Boosting(rounds=12, max_depth=3)
    )
    assert [tree.depth for tree in fitted.trees.trees] == [3] * 12
    assert calls["reduce"] < 3 * 12 and calls["persist"] == 3
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize("depth, leaf_rows", [(1, 30), (3, 30), (6, 700)])
def test_sums_that_follow_from_earlier_trees_give_the_trees_of_mllib(
    table, depth, leaf_rows
):
    boosting = Boosting(
        rounds=7, learning_rate=0.5, max_depth=depth, min_leaf_rows=leaf_rows
    )
    fitted = fit_model(table, ModelInputs(FEATURES, AIRPORTS), boosting)
    rows = fitted.with_vectors(fitted.predict(table))
    other = GBTRegressor(
        labelCol=LABEL,
        maxIter=7,
        stepSize=0.25,
        maxDepth=depth,
        minInstancesPerNode=leaf_rows,
    ).fit(rows)
    own, expected = zip(
        *sorted_rows(other.transform(rows), "raw_prediction", "prediction")
    )
    assert own == pytest.approx(expected, abs=1e-9)


def test_tuning_bins_the_rows_once_and_finds_the_errors_of_separate_fits(
    table, monkeypatch
):
    split = F.when(F.hour("hour_ts") < 18, "train").otherwise("test")
    data = TrainingSet(
        table.withColumn("split", split), ModelInputs(FEATURES, AIRPORTS)
    )
    calls = Counter()
    for name in ("bin_edges", "binned_blocks"):
        monkeypatch.setattr(
            histograms, name, with_call_counter(getattr(histograms, name), calls)
        )
    grid = studies.tune_hyperparameters(
        data, Boosting(rounds=7), depths=(1, 2), rate_percents=(10,)
    ).collect()
    assert calls == {"bin_edges": 1, "binned_blocks": 1} and len(grid) == 2
    for row in grid:
        alone = fit_model(data.train, data.inputs, Boosting(7, 0.1, row.max_depth))
        predicted, labels = np.array(
            sorted_rows(alone.predict(data.test), "raw_prediction", LABEL)
        ).T
        assert row.rmse == pytest.approx(
            np.sqrt(np.mean((predicted - labels) ** 2)), abs=1e-12
        )


def test_rows_are_binned_before_they_are_shuffled(table, monkeypatch):
    shuffled = []
    repartition = type(table).repartition

    def watched(rows, *how):
        shuffled.append(rows.toArrow().nbytes)
        return repartition(rows, *how)

    monkeypatch.setattr(type(table), "repartition", watched)
    fit_model(table, ModelInputs(FEATURES, AIRPORTS), Boosting(rounds=1, max_depth=1))
    assert 0 < sum(shuffled) < 16 * N_ROWS


def test_importances_follow_from_the_fit_without_scoring_the_train_rows(
    table, monkeypatch
):
    data = TrainingSet(
        table.withColumn("split", F.lit("train")), ModelInputs(FEATURES, AIRPORTS)
    )
    boosting = Boosting(rounds=4, learning_rate=0.3, max_depth=2)
    fitted = fit_model(data.train, data.inputs, boosting)
    (variance,) = table.agg(F.var_pop(LABEL)).first()
    errors = fitted.trees.evaluateEachIteration(fitted.with_vectors(table), "squared")
    by_tree = [tree.featureImportances.toArray() for tree in fitted.trees.trees]
    credit = -np.diff([variance, *errors]) @ by_tree

    monkeypatch.setattr(GBTRegressionModel, "evaluateEachIteration", None)
    ranked = sorted_rows(
        studies.feature_importance(data, boosting), "feature_pos", "importance"
    )
    assert [share for _, share in ranked] == pytest.approx(
        credit / credit.sum(), abs=1e-9
    )
