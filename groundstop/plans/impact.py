"""Jobs that join weather to flight disruption for exploratory analysis before modelling."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from groundstop.columns import (
    AIRPORT_HOUR_KEY,
    LABEL,
    LAG_COLUMNS,
    METRICS,
    ROLLING_WINDOW_SIZES,
    ROLLING_COLUMNS,
    STATION_HOUR_KEY,
    WEATHER_FEATURES,
)
from groundstop.config import DEFAULTS, Settings
from groundstop.operators import impact, series, training, weather
from groundstop.plans.inputs import JobInputs
from groundstop.session import checkpoint
from groundstop.sources.schemas import TARGET_AIRPORTS


def join_weather_disruption(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join cleaned weather to the flight metrics and disruption index on airport and hour.

    Timestamps are joined without time zone conversion, although weather is in UTC and schedules
    are in local time; `local_time_join` converts them.
    """
    dfs = JobInputs(spark, data_dir, settings).weather_and_disruption()
    return training.join_weather_disruption(*dfs).select(
        *AIRPORT_HOUR_KEY, *WEATHER_FEATURES, *METRICS, LABEL
    )


def join_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report matched and unmatched hours per airport to expose airport code mismatches."""
    inputs = JobInputs(spark, data_dir, settings)
    weather_df = weather.with_airport_code(inputs.hourly_weather(), settings.code_rule)
    return impact.join_coverage(weather_df, inputs.flight_metrics())


def local_time_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the disruption index to weather after converting local hours to UTC."""
    inputs = JobInputs(spark, data_dir, replace(settings, fill_scope="airport"))
    joined = impact.local_time_join(
        *inputs.weather_and_disruption(), inputs.table(TARGET_AIRPORTS)
    )
    return joined.select(
        *AIRPORT_HOUR_KEY, "icao", "utc_hour", *WEATHER_FEATURES, LABEL
    )


def worst_hours_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each airport's top ten hours by delay, with current weather and rolling means."""
    inputs = JobInputs(spark, data_dir, settings)
    weather_df, metrics_df = inputs.both_sides(
        lambda: inputs.cleaned_weather(LAG_COLUMNS),
        lambda: checkpoint(inputs.flight_metrics()),
    )
    rolling_columns = series.rolling_means(
        *STATION_HOUR_KEY, ROLLING_COLUMNS, ROLLING_WINDOW_SIZES
    )
    joined = training.join_weather_disruption(
        weather_df.withColumns(rolling_columns), metrics_df
    )
    current_columns = ("wind_speed_ms", "visibility_m", "precip_depth_mm")
    return impact.get_top_delay_hours(joined).select(
        *AIRPORT_HOUR_KEY,
        "delay_rank",
        "n_flights",
        *METRICS,
        *current_columns,
        *rolling_columns,
    )


def disruption_by_condition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate disruption by weather condition: fog, rain, snow, thunder, high wind or none."""
    dfs = JobInputs(spark, data_dir, settings).weather_and_disruption(
        impact.CONDITION_COLUMNS
    )
    return impact.disruption_by_condition(training.join_weather_disruption(*dfs))


def weather_spell_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate disruption per weather event (consecutive adverse-weather hours at an airport)."""
    inputs = JobInputs(spark, data_dir, settings)
    return impact.disruption_by_weather_event(
        *inputs.both_sides(inputs.hourly_weather, inputs.disruption)
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model feature's correlation with the index over the training rows."""
    labelled = JobInputs(spark, data_dir, settings).labelled_hours()
    features = training.select_features(labelled.columns)
    return impact.feature_correlations(
        training.drop_incomplete_rows(labelled), features
    )


def weather_lead_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-correlate the index with weather to choose lags and detect time offsets."""
    return impact.lead_lag(
        *JobInputs(spark, data_dir, settings).weather_and_disruption(LAG_COLUMNS)
    )
