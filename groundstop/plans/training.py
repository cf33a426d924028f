"""Jobs that build the training table, and train, evaluate and analyse the disruption model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.columns import AIRPORT_HOUR_KEY, LABEL, SCORE_COLUMNS
from groundstop.config import DEFAULTS, Settings
from groundstop.models import evaluation, studies
from groundstop.models.boosting import DisruptionModel, fit_model, read_model_metadata
from groundstop.models.per_airport import predict_per_airport
from groundstop.operators import scenarios, training
from groundstop.plans.inputs import JobInputs
from groundstop.session import output_folder
from groundstop.sources import storage
from groundstop.sources.schemas import (
    MODEL_FEATURES,
    MODEL_NODES,
    PREDICTIONS,
    SCENARIOS,
)
from groundstop.sources.tables import read_table, write_table
from groundstop.sources.training_sets import write_training_set


def _model_folder(out_dir: str) -> str:
    return f"{out_dir}/model"


def _save_and_reload(
    spark: SparkSession, model: DisruptionModel, out_dir: str | None
) -> DisruptionModel:
    model_dir = _model_folder(output_folder(spark, out_dir))
    model.save(spark, model_dir)
    return DisruptionModel.load(spark, model_dir)


def training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join features and index, drop incomplete rows, split 80/20 in order, and write the result."""
    data = JobInputs(spark, data_dir, settings).training_set()
    return write_training_set(data, output_folder(spark, out_dir))


def corrected_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the training table without the known data quality issues of the default method.

    Values are never imputed across airports, the 999.9 mm sentinel is not treated as rain, every
    target airport can match in the join, flights and weather are joined in the same time zone,
    and the train/test split is chronological.
    """
    return training_table(spark, data_dir, out_dir, settings.corrected())


def airport_vocabulary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the model's one-hot airport features with their train and test row counts."""
    labelled_df = JobInputs(spark, data_dir, settings).labelled_hours()
    data = training.training_set(
        labelled_df, settings.split_by, settings.train_fraction
    )
    return training.airport_vocabulary(labelled_df, data)


def split_by_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the training table chronologically, holding out the latest hours as the test set."""
    data = JobInputs(spark, data_dir, settings).training_set("time")
    return data.rows.select(*AIRPORT_HOUR_KEY, LABEL, "split")


def baseline_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute test metrics for three baseline predictors that a model should outperform."""
    return evaluation.baseline_metrics(
        JobInputs(spark, data_dir, settings).training_set()
    )


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure feature drift between earlier and recent hours, to indicate when to retrain."""
    return evaluation.feature_drift(
        JobInputs(spark, data_dir, settings).training_set("time")
    )


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    data: training.TrainingSet | None = None,
) -> DataFrame:
    """Train the model and save it with its test metrics and test predictions scaled to 0-100.

    Pass `data` to use an existing training set instead of building one from the input directory.
    """
    data = data or JobInputs(spark, data_dir, settings).training_set()
    output_root = output_folder(spark, out_dir)
    model = fit_model(data.train, data.inputs, settings.boosting)
    model.save(spark, _model_folder(output_root))

    predictions_df = model.predict(data.test).select(
        *AIRPORT_HOUR_KEY, LABEL, "raw_prediction"
    )
    scaled_df = evaluation.with_final_score(predictions_df, model.labels)
    saved_df = write_table(scaled_df, output_root, PREDICTIONS.name)
    test_metrics = evaluation.report_test_quality(saved_df, model.labels)
    storage.write_json(
        spark, f"{_model_folder(output_root)}/test_quality.json", test_metrics
    )
    return saved_df


def publish_model_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the model, publish it as tables for scoring, and return one row per saved tree.

    To use it in scoring jobs, set `trained_model = "<out_dir>/model"`.
    """
    data = JobInputs(spark, data_dir, settings).training_set()
    model_dir = _model_folder(output_folder(spark, out_dir))
    fit_model(data.train, data.inputs, settings.boosting).save(spark, model_dir)

    label_summary = read_model_metadata(spark, model_dir)["labels"]
    node_struct = F.struct(*MODEL_NODES.without("tree_id").types)
    return (
        read_table(spark, model_dir, MODEL_NODES)
        .groupBy("tree_id")
        .agg(
            F.lit(read_table(spark, model_dir, MODEL_FEATURES).count()).alias(
                "n_inputs"
            ),
            F.lit(label_summary["low"]).cast("double").alias("label_min"),
            F.lit(label_summary["high"]).cast("double").alias("label_max"),
            F.sort_array(F.collect_list(node_struct)).alias("nodes"),
        )
    )


def model_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the model and report its RMSE and R-squared on the train and test sets."""
    data = JobInputs(spark, data_dir, settings).training_set()
    model = fit_model(data.train, data.inputs, settings.boosting)
    return (
        model.predict(data.rows)
        .groupBy("split")
        .agg(*evaluation.error_summary(model.labels))
    )


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train, save and reload the model, returning predictions before and after for comparison."""
    data = JobInputs(spark, data_dir, settings).training_set()
    fitted_model = fit_model(data.train, data.inputs, settings.boosting)
    loaded_model = _save_and_reload(spark, fitted_model, out_dir)
    comparison_df = loaded_model.predict(
        fitted_model.predict(data.test, "prediction_before"), "prediction_after"
    )
    return comparison_df.select(
        *AIRPORT_HOUR_KEY,
        LABEL,
        "prediction_before",
        "prediction_after",
        F.lit(loaded_model.labels.low).cast("double").alias("label_min"),
        F.lit(loaded_model.labels.high).cast("double").alias("label_max"),
    )


def retrain_and_score_scenarios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train, save and reload a new model, then use it to score every complete scenario."""
    inputs = JobInputs(spark, data_dir, settings)
    scenarios_df = inputs.table(SCENARIOS)
    data = inputs.training_set()
    model = _save_and_reload(
        spark, fit_model(data.train, data.inputs, settings.boosting), out_dir
    )
    return model.score(
        scenarios.with_scenario_features(scenarios_df), settings.scale
    ).select(
        "scenario_id",
        "airport_code",
        F.isnotnull("raw_prediction").alias("is_scored"),
        *SCORE_COLUMNS,
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute train and test error per boosting round, to show where more trees stop helping."""
    data = JobInputs(spark, data_dir, settings).training_set()
    return studies.boosting_curve(
        data, fit_model(data.train, data.inputs, settings.boosting)
    )


def train_on_time_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on earlier hours and predict the latest, for an out-of-time test at all airports."""
    data = JobInputs(spark, data_dir, settings).training_set("time")
    model = fit_model(data.train, data.inputs, settings.study_boosting)
    predictions_df = studies.predict_with_baseline(model, data.test)
    evaluation.report_test_quality(predictions_df, model.labels)
    return predictions_df


def yearly_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each year with a model trained only on the preceding years."""
    data = JobInputs(spark, data_dir, settings).training_set()
    return studies.yearly_backtest(data, settings.study_boosting)


def train_per_airport(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train one model per airport and predict that airport's latest hours."""
    labelled_df = JobInputs(spark, data_dir, settings).labelled_hours()
    complete_df = training.drop_incomplete_rows(labelled_df)
    features = training.select_features(labelled_df.columns)
    return predict_per_airport(
        complete_df, features, settings.study_boosting, settings.train_fraction
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the model's features by how much they reduce its error."""
    data = JobInputs(spark, data_dir, settings).training_set()
    return studies.feature_importance(data, settings.study_boosting)


def weather_ablation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the contribution of weather by training with and without feature groups."""
    data = JobInputs(spark, data_dir, settings).training_set()
    return studies.weather_ablation(data, settings.study_boosting)


def tune_regressor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare tree depths and learning rates on a chronological holdout and select the best."""
    data = JobInputs(spark, data_dir, settings).training_set("time")
    return studies.tune_hyperparameters(data, settings.study_boosting)
