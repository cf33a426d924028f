"""Tests that vectorized tree inference matches MLlib's row-by-row predictions."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F

from groundstop.columns import LABEL
from groundstop.config import Boosting
from groundstop.models.boosting import DisruptionModel, LabelSummary, fit_model
from groundstop.models.encoding import assemble_features
from groundstop.operators.training import ModelInputs
from groundstop.session import create_small_dataframe
from tests.support import at, sorted_rows

INPUTS = ModelInputs(list("uvwxyz"), ["AAA", "BBB", "CCC"])


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(-3, 4, (6, 2000)) * (rng.random((6, 2000)) < 0.7) / 2
    codes = rng.choice([*INPUTS.airports, "unlisted"], 2000)
    labels = (
        values[0] * values[1] + values[5] + 3 * (codes == "AAA") - 3 * (codes == "BBB")
    )
    numeric_fields = ", ".join(f"{name} double" for name in (*INPUTS.features, LABEL))
    rows = zip(codes, map(at, range(2000)), *values, labels)
    return create_small_dataframe(
        spark, rows, f"airport_code string, hour_ts timestamp_ntz, {numeric_fields}"
    )


def test_vectorized_predictions_match_mllib_without_calling_transform(
    table, monkeypatch
):
    gbt_model = GBTRegressor(labelCol=LABEL, maxIter=4).fit(
        assemble_features(table, INPUTS)
    )
    model = DisruptionModel(INPUTS, LabelSummary.of(table), gbt_model)
    column_overrides = [
        {name: F.col(name) + 0.25 for name in INPUTS.features},
        {"u": F.lit(np.nan), "v": F.lit(-np.inf)},
        {"airport_code": F.lit(None), **dict.fromkeys(INPUTS.features, F.lit(0.0))},
    ]
    input_df = table
    for overrides in column_overrides:
        input_df = input_df.union(table.withColumns(overrides))
    assembled_df = assemble_features(input_df, INPUTS)
    assert sorted_rows(
        assembled_df.select(F.unwrap_udt("features").type).distinct()
    ) == [(0,), (1,)]
    expected = (
        gbt_model.transform(assembled_df).select("prediction").toArrow()[0].to_pylist()
    )

    monkeypatch.setattr(GBTRegressionModel, "transform", None)
    actual = model.predict(input_df.coalesce(1)).toArrow()["raw_prediction"].to_pylist()
    assert actual == pytest.approx(expected, abs=1e-12)


def test_trees_without_splits_predict_mean_unless_a_feature_is_null(table):
    model = fit_model(table.withColumn(LABEL, F.lit(2.5)), INPUTS, Boosting(rounds=7))
    input_df = table.withColumn("x", F.when(F.col("x") > 0, 1.0))
    assert set(sorted_rows(model.predict(input_df), "x", "raw_prediction")) == {
        (1.0, 2.5),
        (None, None),
    }


def test_null_feature_check_avoids_higher_order_functions(table, capsys):
    fit_model(table, INPUTS, Boosting(rounds=1, max_depth=1)).predict(table).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "lambdafunction" not in plan
