"""Tests for held-out model accuracy and invariants that hold for any number of trees."""

from dataclasses import replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from groundstop.columns import (
    AIRPORT_HOUR_KEY,
    CALENDAR_FEATURES,
    FEATURES,
    INTERACTIONS,
    LABEL,
    WEATHER_FEATURES,
)
from groundstop.config import DEFAULTS, Boosting, Settings
from groundstop.errors import GroundstopError, MissingInputError, SizeLimitError
from groundstop.functions.statistics import rmse
from groundstop.models import studies
from groundstop.models.boosting import DisruptionModel, fit_model
from groundstop.models.encoding import assemble_features
from groundstop.models.per_airport import fit_predict_boosted_trees, predict_per_airport
from groundstop.models.tree_tables import SavedModel, load_input_names
from groundstop.operators.training import ModelInputs, TrainingSet
from groundstop.plans import impact, scoring, training
from groundstop.plans.inputs import JobInputs
from groundstop.session import checkpoint, create_small_dataframe
from tests.conftest import samples_folder
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    sorted_rows,
    make_tree_node,
)

FAST_SETTINGS = Settings(boosting=Boosting(rounds=12))


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return JobInputs(spark, data_dir).training_set()


@pytest.fixture(scope="module")
def model(data):
    """Fit the production model with all 500 trees."""
    return fit_model(data.train, data.inputs)


def compute_rmse(df, prediction_col="raw_prediction") -> float:
    return df.agg(rmse(F.col(LABEL), F.col(prediction_col))).first()[0]


def test_production_model_beats_baseline_on_unseen_airports(data, model):
    predictions_df = studies.predict_with_baseline(model, data.test)
    assert DEFAULTS.boosting == Boosting(
        rounds=500, learning_rate=0.05, max_depth=6, seed=42
    )
    assert model.trees.getNumTrees == 500
    assert (
        0
        < compute_rmse(predictions_df)
        < 0.9 * compute_rmse(predictions_df, "baseline_prediction")
    )


def test_train_rmse_never_increases_across_boosting_rounds(data, model):
    curve = studies.boosting_curve(data, model).collect()
    assert [point.n_rounds for point in curve] == list(range(1, 501))
    assert all(b.train_rmse <= a.train_rmse for a, b in pairwise(curve))
    assert curve[-1].test_rmse == pytest.approx(compute_rmse(model.predict(data.test)))
    assert [p for p in curve if p.is_best] == [
        min(curve, key=lambda point: point.test_rmse)
    ]


def test_save_overwrites_existing_model(spark, data, model, tmp_path):
    with pytest.raises(MissingInputError, match="no trained model"):
        DisruptionModel.load(spark, str(tmp_path))
    fit_model(data.test, data.inputs, Boosting(rounds=1)).save(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    loaded = DisruptionModel.load(spark, str(tmp_path))
    assert (loaded.inputs.names, loaded.labels) == (model.inputs.names, model.labels)
    assert_same_table(loaded.predict(data.test), model.predict(data.test))


def test_boosting_round_shrinks_residual_by_learning_rate(spark):
    rows = [
        ("A", at(i), i % 2, i // 2 % 2, 10 * (i % 2) + 2 * (i // 2 % 2))
        for i in range(8)
    ]
    schema = f"airport_code string, hour_ts timestamp_ntz, x double, y double, {LABEL} double"
    df = create_small_dataframe(spark, rows, schema)
    stump_config = Boosting(rounds=2, learning_rate=0.05, max_depth=1, min_leaf_rows=1)
    fitted_model = fit_model(df, ModelInputs(["x", "y"], ["A"]), stump_config)
    assert compute_rmse(fitted_model.predict(df)) == pytest.approx(0.95)


def test_fit_is_independent_of_partitioning(data):
    train_dfs = (data.train, data.train.repartition(5))
    first_model, second_model = (
        fit_model(df, data.inputs, Boosting(rounds=2)) for df in train_dfs
    )
    assert_same_table(first_model.predict(data.test), second_model.predict(data.test))


def test_unknown_airports_one_hot_encode_to_zeros(spark):
    codes = ["AAA", "BBB", "aaa", None]
    df = create_small_dataframe(spark, enumerate(codes), "x int, airport_code string")
    vectors_df = assemble_features(df, ModelInputs(["x"], ["AAA", "BBB"])).select(
        vector_to_array("features")
    )
    assert sorted_rows(vectors_df) == [
        ([0, 1, 0],),
        ([1, 0, 1],),
        ([2, 0, 0],),
        ([3, 0, 0],),
    ]


def test_encodes_one_feature_per_airport_at_high_cardinality(spark, tmp_path):
    codes = [f"A{number:03d}" for number in range(300)]
    rows = [
        (code, at(i), 9.0 * (code == "A290"), "train" if code < "A295" else "test")
        for code in codes
        for i in range(30)
    ]
    schema = f"airport_code string, hour_ts timestamp_ntz, {LABEL} double, split string"
    df = create_small_dataframe(spark, rows, schema).withColumns(
        dict.fromkeys(FEATURES, F.lit(0.0))
    )
    dataset = TrainingSet(df, ModelInputs(FEATURES, codes))
    boosting = Boosting(rounds=2)
    fit_model(dataset.train, dataset.inputs, boosting).save(spark, str(tmp_path))
    loaded = DisruptionModel.load(spark, str(tmp_path))
    input_names = load_input_names(spark, str(tmp_path))
    assert (
        loaded.trees.numFeatures == len(input_names) == 331
        and input_names == loaded.inputs.names
    )
    assert ("all", 331) in sorted_rows(
        studies.weather_ablation(dataset, boosting), "feature_set", "n_features"
    )
    for stored_model in (loaded, SavedModel.load(spark, str(tmp_path))):
        assert compute_rmse(stored_model.predict(df)) == pytest.approx(0)


def test_published_model_predictions_match_fitted_model(spark, data, model, tmp_path):
    model.save(spark, str(tmp_path))
    published = SavedModel.load(spark, str(tmp_path))
    assert len(published.roots) == 500
    assert_same_table(
        *(
            m.predict(data.rows)[[*AIRPORT_HOUR_KEY, "raw_prediction"]]
            for m in (published, model)
        )
    )
    with pytest.raises(SizeLimitError, match="max_model_nodes"):
        SavedModel.load(spark, str(tmp_path), max_nodes=1000)


def test_scoring_jobs_use_published_model_and_label_bounds(spark, small_dir, tmp_path):
    trees = training.publish_model_tables(
        spark, small_dir, str(tmp_path), FAST_SETTINGS
    ).collect()
    assert sorted(tree.tree_id for tree in trees) == list(range(12))
    for tree in trees:
        assert [node.is_root for node in tree.nodes] == [True] + [False] * (
            len(tree.nodes) - 1
        )
        assert all(
            node.missing_id in (node.below_id, node.other_id) for node in tree.nodes
        )
        assert all(
            node.is_leaf == (node.below_id == node.node_id) for node in tree.nodes
        )

    settings = Settings(trained_model=f"{tmp_path}/model", scale_from_model=True)
    _, n_inputs, low, high, _ = trees[0]
    assert (
        len(scoring.align_features(spark, small_dir, settings).first().features)
        == n_inputs
    )
    for raw, score in sorted_rows(
        scoring.score_scenarios(spark, small_dir, settings), "raw_prediction", "score"
    ):
        assert score == pytest.approx(np.clip((raw - low) / (high - low) * 100, 0, 100))


def test_saved_trees_follow_left_right_and_missing_branches(spark):
    nodes = [
        make_tree_node(0, ("temp_c", 1.0), (1, 2, 3)),
        make_tree_node(1, ("airport_O'X", 1.0), (4, 5, 5)),
        make_tree_node(2, ("never supplied", 1.0), (6, 3, 3)),
        *(make_tree_node(i, value=-i / 10) for i in range(3, 7)),
    ]
    cases = [(None, "A", -0.3), (0.5, None, -0.4), (0.5, "O'X", -0.5), (1.0, "A", -0.6)]
    df = create_small_dataframe(spark, cases, "temp_c double, airport_code string")
    assert_rows(SavedModel(pa.Table.from_pylist(nodes)).predict(df), cases)


def test_rejects_tree_with_cycle():
    with pytest.raises(GroundstopError, match="never reaches a leaf"):
        SavedModel(
            pa.Table.from_pylist(
                [make_tree_node(0, ("hour", 1.0), (0, 1, 1)), make_tree_node(1)]
            )
        )


def test_predictions_are_scaled_by_train_label_range(spark, data_dir, data, tmp_path):
    predictions_df = training.train_and_score(
        spark, data_dir, str(tmp_path), FAST_SETTINGS
    )
    low, high = data.train.agg(F.min(LABEL), F.max(LABEL)).first()
    assert_same_table(
        *(df.select(*AIRPORT_HOUR_KEY, LABEL) for df in (predictions_df, data.test))
    )
    for raw, score in sorted_rows(
        predictions_df, "raw_prediction", "final_score_0_100"
    ):
        assert score == pytest.approx((raw - low) / (high - low) * 100)
    assert (tmp_path / "model" / "test_quality.json").exists()


def test_metrics_per_split(spark, data_dir):
    metrics = training.model_metrics(spark, data_dir, FAST_SETTINGS).collect()
    assert sorted(row.split for row in metrics) == ["test", "train"]
    for row in metrics:
        assert 0 < row.rmse < row.baseline_rmse
        assert row.r2 == pytest.approx(1 - (row.rmse / row.label_std) ** 2)


def test_model_roundtrip_preserves_predictions(spark, data_dir):
    roundtrip_df = training.model_roundtrip(spark, data_dir, settings=FAST_SETTINGS)
    pairs = sorted_rows(roundtrip_df, "prediction_before", "prediction_after")
    assert pairs and all(
        before is not None and before == after for before, after in pairs
    )


def test_retrained_model_scores_complete_scenarios_and_rates_windy_ones_higher(
    spark, data_dir
):
    scored_df = training.retrain_and_score_scenarios(
        spark, data_dir, settings=FAST_SETTINGS
    )
    scenarios_df = spark.read.parquet(f"{data_dir}/scenarios.parquet").drop(
        "airport_code"
    )
    joined_pdf = (
        scored_df.join(scenarios_df, "scenario_id", "full").toArrow().to_pandas()
    )
    numeric_inputs = joined_pdf.loc[:, "month_of_year":"precip_depth_mm"]
    assert joined_pdf.is_scored.equals(np.isfinite(numeric_inputs).all(axis=1))
    assert joined_pdf.is_scored.equals(joined_pdf.band.notna())
    calm_mean, windy_mean = joined_pdf.groupby(
        joined_pdf.wind_speed_ms > 15
    ).raw_prediction.mean()
    assert windy_mean > calm_mean


def test_time_split_model_beats_baseline(spark, data_dir):
    predictions_df = training.train_on_time_split(spark, data_dir)
    test_df = (
        training.split_by_time(spark, data_dir).where("split = 'test'").drop("split")
    )
    assert_same_table(predictions_df.select(test_df.columns), test_df)
    assert compute_rmse(predictions_df) < compute_rmse(
        predictions_df, "baseline_prediction"
    )


def test_backtest_uses_only_earlier_years(spark, data_dir, data):
    predictions_df = training.yearly_backtest(spark, data_dir)
    years, labels = np.array(sorted_rows(data.rows.select(F.year("hour_ts"), LABEL))).T
    expected = [
        (year, sum(years < year), labels[years < year].mean(), sum(years == year))
        for year in np.unique(years)[1:]
    ]
    assert_rows(
        predictions_df.groupBy("test_year", "n_train", "baseline_prediction").count(),
        expected,
    )
    assert compute_rmse(predictions_df) < compute_rmse(
        predictions_df, "baseline_prediction"
    )


def test_weather_is_the_strongest_predictor(spark, data_dir, data):
    ranked = (
        training.feature_importance(spark, data_dir).sort("importance_rank").collect()
    )
    importances = {row.feature_name: row.importance for row in ranked}
    assert [data.inputs.names[row.feature_pos] for row in ranked] == list(importances)
    assert sum(importances.values()) == pytest.approx(1)
    assert ranked[0].feature_name in set(FEATURES) - set(CALENDAR_FEATURES)
    unseen_airports = set(data.inputs.airports) - {
        code for (code,) in sorted_rows(data.train, "airport_code")
    }
    assert unseen_airports and all(
        importances[f"airport_{code}"] == 0 for code in unseen_airports
    )


def test_weather_features_reduce_rmse(spark, data_dir, data):
    results = {
        row.feature_set: row
        for row in training.weather_ablation(spark, data_dir).collect()
    }
    assert [row.n_features - len(data.inputs.airports) for row in results.values()] == [
        3,
        13,
        31,
    ]
    assert results["all"].rmse < results["no_weather"].rmse


def test_tuning_selects_lowest_rmse(spark, data_dir):
    grid = training.tune_regressor(spark, data_dir).collect()
    (best,) = [row for row in grid if row.is_best]
    assert [row[:2] for row in grid] == [(3, 5), (3, 10), (6, 5), (6, 10)]
    assert best.rmse == min(row.rmse for row in grid) < best.baseline_rmse


def test_per_airport_models_beat_baseline(spark, data_dir, data):
    predictions_df = training.train_per_airport(spark, data_dir)
    expected = []
    for code, rows in groupby(
        sorted_rows(data.rows, *AIRPORT_HOUR_KEY, LABEL), itemgetter(0)
    ):
        labels = [label for *_, label in rows]
        expected.append(
            (code, len(labels) * 4 // 5, np.mean(labels[: len(labels) * 4 // 5]))
        )
    assert_rows(
        predictions_df.select(
            "airport_code", "n_train", "baseline_prediction"
        ).distinct(),
        expected,
    )
    assert compute_rmse(predictions_df) < compute_rmse(
        predictions_df, "baseline_prediction"
    )


def test_per_airport_models_with_long_history_beat_baseline(spark):
    predictions_df = training.train_per_airport(spark, f"{samples_folder()}/sf0.1")
    long_history_df = checkpoint(predictions_df.where("n_train >= 1500"))
    assert compute_rmse(long_history_df) < compute_rmse(
        long_history_df, "baseline_prediction"
    )


def test_per_airport_model_trains_only_on_its_own_history(spark):
    rows = [("A", at(i), 0.0, 1.0 if i < 8 else 50.0) for i in range(10)] + [
        ("B", at(0), 0.0, 7.0)
    ]
    df = create_small_dataframe(
        spark,
        rows[::-1],
        f"airport_code string, hour_ts timestamp_ntz, x double, {LABEL} double",
    )
    assert sorted_rows(predict_per_airport(df, ["x"], FAST_SETTINGS.boosting, 0.8)) == [
        ("A", at(8), 8, 50.0, 1.0, 1.0),
        ("A", at(9), 8, 50.0, 1.0, 1.0),
        ("B", at(0), 0, 7.0, None, None),
    ]


def test_per_airport_trees_learn_feature_interaction():
    features = np.random.default_rng(1).integers(0, 4, (1200, 3)).astype(float)
    labels = 5.0 * (features[:, 0] > 1) * (features[:, 1] == 0) + features[:, 2]
    predictions = fit_predict_boosted_trees(
        features, labels[:1000], Boosting(rounds=200, min_leaf_rows=20)
    )
    assert predictions == pytest.approx(labels[1000:], abs=0.01)


def test_corrected_table_joins_on_local_time_and_splits_chronologically(
    spark, data_dir
):
    df = training.corrected_training_table(spark, data_dir)
    columns = [*AIRPORT_HOUR_KEY, *WEATHER_FEATURES, LABEL]
    local_time_df = impact.local_time_join(
        spark, data_dir, replace(DEFAULTS, precip_cap_mm=999)
    )
    assert_same_table(
        df.select(columns), local_time_df.join(df, columns[:2], "semi")[columns]
    )
    assert df.count() > 0.8 * local_time_df.dropna().count()
    assert set(INTERACTIONS) < set(df.columns)
    assert df.where(F.col("hour") != F.hour("hour_ts")).isEmpty()
    test_range, train_range = sorted_rows(
        df.groupBy("split").agg(F.min("hour_ts"), F.max("hour_ts"))
    )
    assert train_range[2] < test_range[1]
