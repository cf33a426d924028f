"""Jobs that decode, clean, audit and export weather data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.columns import (
    INTERACTIONS,
    MEASUREMENT_COLUMNS,
    STATION_HOUR_KEY,
    WEATHER_FEATURES,
)
from groundstop.config import DEFAULTS, Settings
from groundstop.operators import series, weather, weather_quality
from groundstop.plans.inputs import JobInputs
from groundstop.session import checkpoint, output_folder
from groundstop.sources import tables
from groundstop.sources.schemas import CLEAN_WEATHER, OBSERVATIONS, build_schema

log = logging.getLogger(__name__)


def decode_observations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode each raw weather report into six measurements and four flags."""
    return JobInputs(spark, data_dir, settings).decoded()


def hourly_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average the decoded reports per airport-hour, without filling nulls."""
    return JobInputs(spark, data_dir, settings).hourly_weather()


def clean_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    downloaded: str | None = None,
) -> DataFrame:
    """Decode the reports, average them per airport-hour, forward-fill and write the result.

    `downloaded` is an optional folder of additional raw files. If set, each row also includes
    the total report count (`n_reports`) and the count from that folder (`n_downloaded`).
    """
    inputs = JobInputs(spark, data_dir, settings)
    n_reports, *agg_exprs = weather.WEATHER_ROLLUP.averages()
    if downloaded:
        decoded = inputs.decoded_with(downloaded)
        agg_exprs.insert(0, F.count_if("is_downloaded").alias("n_downloaded"))
    else:
        decoded = inputs.decoded()
    # Null timestamps form one group per airport, which avoids a second scan to count them.
    aggregated = checkpoint(
        weather.with_report_hour(decoded)
        .groupBy(*STATION_HOUR_KEY)
        .agg(n_reports, *agg_exprs)
    )
    (n_invalid_timestamps,) = (
        aggregated.filter(F.isnull("hour_ts")).agg(F.sum("n_reports")).first()
    )
    level = logging.WARNING if n_invalid_timestamps else logging.INFO
    log.log(
        level,
        "Left out %d weather reports without a valid time.",
        n_invalid_timestamps or 0,
    )

    hourly = aggregated if downloaded else aggregated.drop("n_reports")
    cleaned = weather.fill_weather(
        hourly.filter(F.isnotnull("hour_ts")), settings.fill_scope
    )
    return tables.write_table(
        cleaned, output_folder(spark, out_dir), CLEAN_WEATHER.name
    )


def fill_per_airport(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forward-fill hourly weather within each airport and report the age of the filled values."""
    hourly = hourly_weather(spark, data_dir, settings).drop("n_reports")
    return series.fill_with_age(hourly, *STATION_HOUR_KEY, MEASUREMENT_COLUMNS)


def weather_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the 31 model features: cleaned weather, calendar fields, lags and rolling means."""
    return (
        JobInputs(spark, data_dir, settings)
        .weather_features()
        .select(*weather.FEATURE_TABLE_COLUMNS)
    )


def clock_window_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute lags and rolling means over time-based windows, so gaps do not widen the lookback."""
    filled = weather.fill_weather(hourly_weather(spark, data_dir, settings), "airport")
    return weather.clock_window_features(filled)


def interaction_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive wind x snow, temperature x rain and visibility x fog for every airport-hour."""
    input_columns = [name for pair in INTERACTIONS.values() for name in pair]
    cleaned = JobInputs(spark, data_dir, settings).cleaned_weather(input_columns)
    return weather.with_interactions(cleaned).select(*STATION_HOUR_KEY, *INTERACTIONS)


def export_weather_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the cleaned weather as sorted CSV and read it back with row numbers in file order."""
    path = tables.csv_path(output_folder(spark, out_dir), CLEAN_WEATHER.name)
    tables.write_csv(
        JobInputs(spark, data_dir, settings).cleaned_weather().sort(*STATION_HOUR_KEY),
        path,
    )
    exported = tables.read_csv(spark, path, build_schema(CLEAN_WEATHER.types))
    return tables.with_file_order(exported, "row_no").select(
        *STATION_HOUR_KEY, "row_no", *WEATHER_FEATURES
    )


def decode_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count usable, absent, malformed and out-of-range values per airport and packed column."""
    return weather_quality.decode_quality(
        JobInputs(spark, data_dir, settings).raw_reports()
    )


def repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports by airport and time, distinguishing exact matches from conflicts."""
    return weather_quality.find_duplicate_reports(
        JobInputs(spark, data_dir).table(OBSERVATIONS)
    )


def weather_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List gaps in the hourly reports, which extend the lookback of row-based lags."""
    return series.find_gaps(
        hourly_weather(spark, data_dir, settings), *STATION_HOUR_KEY
    )


def corrected_precipitation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute hourly precipitation without the missing-value code that decodes to 999.9 mm."""
    return weather_quality.corrected_precipitation(
        JobInputs(spark, data_dir, settings).decoded()
    )


def cross_airport_fill_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find values that the global forward fill propagates from one airport to another."""
    return weather_quality.cross_airport_fill_audit(
        hourly_weather(spark, data_dir, settings)
    )
