"""Check the disruption index against hand-computed values, MLlib and a NumPy reference."""

from math import sqrt

import numpy as np
import pytest
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import functions as F

from groundstop.columns import AIRPORT_HOUR_KEY, LABEL, METRICS, Z_SCORES
from groundstop.errors import MissingInputError
from groundstop.models.index_state import load_index, save_index
from groundstop.operators import index
from groundstop.plans import disruption, flights
from groundstop.session import create_small_dataframe
from tests.support import assert_rows, sorted_rows


def make_metrics_df(spark, rows):
    schema = "row_no int, " + ", ".join(f"{name} double" for name in METRICS)
    return create_small_dataframe(
        spark, [(i, *row) for i, row in enumerate(rows)], schema
    )


def index_values(indexed_df):
    return [value for _, value in sorted_rows(indexed_df, "row_no", LABEL)]


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(0, 0, 0), (10, 0.25, 0.1), (20, 0.5, 0.2)], [-sqrt(4.5), 0, sqrt(4.5)]),
        ([(0, 0, 0.1), (10, 0.25, 0.1), (20, 0.5, 0.1)], [-sqrt(3), 0, sqrt(3)]),
        ([(7, 0, 1), (7, 1, 0)], [-sqrt(2), sqrt(2)]),
        ([(0, 0, 0), (10, 0.5, 0), (None, 1, 0)], [-sqrt(2), sqrt(2), 3 / sqrt(2)]),
        ([(5, 0, 0), (5, 0, 0), (None, 1, 0)], [0, 0, 0]),
        ([(None, 1, 0)], [None]),
    ],
    ids=[
        "rising",
        "one constant",
        "constant delay",
        "incomplete",
        "all constant",
        "no fit",
    ],
)
def test_index_matches_hand_computed_values(spark, rows, expected):
    df = make_metrics_df(spark, rows)
    assert index_values(index.apply_index(df, index.fit_index(df))) == pytest.approx(
        expected
    )
    per_group_df = index.index_per_group(df.withColumn("group", F.lit("g")), "group")
    assert index_values(per_group_df) == pytest.approx(expected)


def test_loadings_match_mllib_pca(spark, small_dir):
    hourly_df = flights.hourly_flight_metrics(spark, small_dir).filter(
        index.is_complete()
    )
    state = index.fit_index(hourly_df)
    assembler = VectorAssembler(inputCols=list(Z_SCORES), outputCol="z")
    pca = PCA(k=1, inputCol="z").fit(
        assembler.transform(index.standardize(hourly_df, state))
    )
    component = pca.pc.toArray()[:, 0]
    assert state.loadings == pytest.approx(component * np.sign(component[0]))
    stats_df = index.apply_index(hourly_df, state).agg(F.avg(LABEL), F.var_pop(LABEL))
    assert_rows(stats_df, [(0.0, state.eigenvalue)])


def impute_row_by_row(values: np.ndarray) -> np.ndarray:
    is_missing = np.isnan(values)
    complete = values[~is_missing.any(axis=1)]
    z = np.where(is_missing, 0, (values - complete.mean(axis=0)) / complete.std(axis=0))
    for _ in range(10):
        loadings = np.linalg.svd(z, full_matrices=False)[2][0]
        loadings *= np.sign(loadings[0])
        scores = z @ loadings
        z = np.where(is_missing, np.outer(scores, loadings), z)
    return scores


def test_imputation_handles_every_missing_value_pattern(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(200, 1)) + rng.normal(size=(200, 3))
    values[rng.random(values.shape) < 0.3] = np.nan
    df = make_metrics_df(spark, np.where(np.isnan(values), None, values).tolist())
    imputed_df = index.imputed_index(index.standardize(df, index.fit_index(df)))
    assert len(np.unique(np.isnan(values), axis=0)) == 8
    assert index_values(imputed_df) == pytest.approx(
        impute_row_by_row(values), abs=1e-10
    )


def test_imputation_matches_numpy_on_sample_data(spark, data_dir):
    rows = sorted_rows(
        flights.hourly_flight_metrics(spark, data_dir), *AIRPORT_HOUR_KEY, *METRICS
    )
    values = np.array([row[2:] for row in rows], dtype=float)
    expected = [
        (*row[:2], row.count(None), value)
        for row, value in zip(rows, impute_row_by_row(values))
    ]
    assert_rows(disruption.index_with_imputed_delay(spark, data_dir), expected)


def test_index_state_save_load_roundtrip(spark, tmp_path):
    with pytest.raises(MissingInputError, match="index state"):
        load_index(spark, str(tmp_path))
    state = index.fit_index(
        make_metrics_df(spark, [(1, 0, 0), (10, 0.3, 0.1), (7, 0.5, 0.7)])
    )
    save_index(spark, str(tmp_path), state)
    assert load_index(spark, str(tmp_path)) == state
