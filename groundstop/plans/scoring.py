"""Jobs that apply the saved model to what-if scenarios and observed weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.columns import AIRPORT_HOUR_KEY, SCORE_COLUMNS, STATION_HOUR_KEY
from groundstop.config import DEFAULTS, Settings
from groundstop.models import evaluation, explanation
from groundstop.models.boosting import LabelSummary
from groundstop.models.tree_tables import load_input_names
from groundstop.operators import departures, scenarios
from groundstop.operators.history import distinct_airports
from groundstop.operators.training import TrainingSet, drop_incomplete_rows
from groundstop.operators.weather import with_interactions
from groundstop.plans.inputs import JobInputs
from groundstop.session import output_folder
from groundstop.sources.schemas import PREDICTIONS, SCENARIOS, TARGET_AIRPORTS
from groundstop.sources.tables import write_table


def _build_scenario_features(inputs: JobInputs) -> DataFrame:
    return scenarios.with_scenario_features(inputs.table(SCENARIOS))


def _score_training_rows(inputs: JobInputs) -> DataFrame:
    model = inputs.saved_model()
    features_df = with_interactions(drop_incomplete_rows(inputs.labelled_hours()))
    return model.score(features_df, inputs.settings.scale)


def validate_scenarios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate scenarios against the allowed ranges and airports, and quarantine invalid rows."""
    inputs = JobInputs(spark, data_dir)
    known_airports_df = distinct_airports(inputs.history())
    validated_df = scenarios.validate_scenarios(
        inputs.table(SCENARIOS), known_airports_df
    )
    invalid_df = validated_df.filter(~F.col("is_valid")).drop("is_valid")
    write_table(invalid_df, output_folder(spark, out_dir), "scenario_quarantine")
    return validated_df.select("scenario_id", "is_valid", "failed_columns")


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for each scenario, assuming constant weather in the preceding hours."""
    features_df = _build_scenario_features(JobInputs(spark, data_dir))
    return features_df.select("scenario_id", "airport_code", *scenarios.ALL_FEATURES)


def align_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assemble each scenario's feature vector in the order that the saved model expects."""
    inputs = JobInputs(spark, data_dir, settings)
    feature_names = load_input_names(spark, inputs.model_folder())
    aligned_df = scenarios.align_features(
        _build_scenario_features(inputs), feature_names
    )
    return aligned_df.select("scenario_id", "features", "airport_known")


def score_scenarios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a 0-100 score and a severity band for each what-if scenario."""
    inputs = JobInputs(spark, data_dir, settings)
    scored_df = inputs.saved_model().score(
        _build_scenario_features(inputs), inputs.settings.scale
    )
    return scored_df.select("scenario_id", "airport_code", *SCORE_COLUMNS)


def scenario_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every known airport by hour of day, wind and weather type, as a risk lookup table."""
    inputs = JobInputs(spark, data_dir, settings)
    grid_df = scenarios.build_scenario_grid(distinct_airports(inputs.history()))
    scored_df = inputs.saved_model().score(
        scenarios.with_scenario_features(grid_df), inputs.settings.scale
    )
    wind_speed = F.col("wind_speed_ms").cast("int")
    return scored_df.select(
        "airport_code", "hour_of_day", wind_speed, "weather_kind", *SCORE_COLUMNS
    )


def score_weather_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every airport-hour of observed weather, whether or not it had flights."""
    inputs = JobInputs(spark, data_dir, settings)
    model = inputs.saved_model()
    scored_df = model.score(
        with_interactions(inputs.weather_features()), inputs.settings.scale
    )
    return scored_df.select(*STATION_HOUR_KEY, "airport_code", *SCORE_COLUMNS)


def explain_weather_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each airport-hour's prediction into contributions from six feature groups."""
    inputs = JobInputs(spark, data_dir, settings)
    contributions_df = explanation.explain(
        inputs.saved_model(), with_interactions(inputs.weather_features())
    )
    return contributions_df.select(
        *STATION_HOUR_KEY,
        "raw_prediction",
        "base_value",
        *explanation.CONTRIBUTION_COLUMNS,
    )


def score_departures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """As-of join each departure to the score and age of its airport's latest completed hour."""
    inputs = JobInputs(spark, data_dir, settings)
    flights_df = inputs.filtered_flights()
    airports_df = inputs.table(TARGET_AIRPORTS)
    hourly_scores_df = score_weather_hours(spark, data_dir, settings)
    return departures.score_departures(flights_df, airports_df, hourly_scores_df)


def saved_model_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    data: TrainingSet | None = None,
) -> DataFrame:
    """Write the saved model's test predictions, min-max scaled by the training label range.

    Pass `data` to use an existing training set instead of building one from the input directory.
    """
    inputs = JobInputs(spark, data_dir, settings)
    model = inputs.saved_model()
    data = data or inputs.training_set()
    predictions_df = model.predict(with_interactions(data.test)).select(
        *AIRPORT_HOUR_KEY, "raw_prediction"
    )
    scaled_df = evaluation.with_final_score(predictions_df, LabelSummary.of(data.train))
    return write_table(scaled_df, output_folder(spark, out_dir), PREDICTIONS.name)


def saved_model_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the saved model against the observed index, per airport and overall ('*')."""
    return evaluation.airport_metrics(
        _score_training_rows(JobInputs(spark, data_dir, settings))
    )


def band_confusion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the saved model's confusion matrix of predicted versus observed severity bands."""
    inputs = JobInputs(spark, data_dir, settings)
    return evaluation.band_confusion_matrix(
        _score_training_rows(inputs), inputs.settings.scale
    )


def alert_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the precision and recall of disruption alerts at each candidate score threshold."""
    inputs = JobInputs(spark, data_dir, settings)
    return evaluation.alert_thresholds(
        _score_training_rows(inputs), inputs.settings.scale
    )
