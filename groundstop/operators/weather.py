"""Transform decoded reports into cleaned hourly weather and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.columns import (
    FEATURES,
    INTERACTIONS,
    LAG_OFFSETS,
    LAG_COLUMNS,
    MEASUREMENT_COLUMNS,
    ROLLING_WINDOW_SIZES,
    ROLLING_COLUMNS,
    STATION_HOUR_KEY,
    WEATHER_FEATURES,
    lag_column_name,
    rolling_column_name,
)
from groundstop.config import DEFAULTS, CodeRule, FillScope
from groundstop.functions.codes import icao_to_iata
from groundstop.functions.times import calendar_features, floor_hour, hour_number
from groundstop.operators import series
from groundstop.operators.rollup import Rollup

WEATHER_ROLLUP = Rollup(
    STATION_HOUR_KEY, "n_reports", {name: name for name in WEATHER_FEATURES}
)
FEATURE_TABLE_COLUMNS = (*STATION_HOUR_KEY, "airport_code", *FEATURES)


def with_report_hour(decoded_df: DataFrame) -> DataFrame:
    """Add `hour_ts`, which is null for reports without a valid timestamp."""
    return decoded_df.withColumn("hour_ts", floor_hour(F.col("observed_at")))


def filter_timestamped_reports(decoded_df: DataFrame) -> DataFrame:
    """Keep reports with a valid timestamp and add `hour_ts`."""
    return with_report_hour(decoded_df.filter(F.isnotnull("observed_at")))


def hourly_weather(decoded_df: DataFrame) -> DataFrame:
    """Average reports per airport-hour. Flags become fractions; precipitation is not summed."""
    return WEATHER_ROLLUP.average(with_report_hour(decoded_df))


def get_carryover_measures(hourly_df: DataFrame, scope: FillScope) -> DataFrame | None:
    """Return the values carried over from preceding airports, or None for the airport scope."""
    if scope == "airport":
        return None
    if scope == "global":
        return series.get_carryover_values(
            hourly_df, *STATION_HOUR_KEY, _measure_columns(hourly_df)
        )
    raise ValueError(f"Unknown fill scope {scope!r}.")


def fill_weather(
    hourly_df: DataFrame, scope: FillScope = DEFAULTS.fill_scope
) -> DataFrame:
    """Forward-fill measurements. The global scope reads `hourly_df` twice, so checkpoint it."""
    carryover = get_carryover_measures(hourly_df, scope)
    return series.forward_fill(
        hourly_df, *STATION_HOUR_KEY, _measure_columns(hourly_df), carryover
    )


def _measure_columns(hourly_df: DataFrame) -> list[str]:
    return [name for name in MEASUREMENT_COLUMNS if name in hourly_df.columns]


def with_airport_code(
    weather: DataFrame, rule: CodeRule = DEFAULTS.code_rule
) -> DataFrame:
    """Add the IATA `airport_code` used in the flight data."""
    return weather.withColumn("airport_code", icao_to_iata("icao", rule))


def with_features(
    cleaned_df: DataFrame, rule: CodeRule = DEFAULTS.code_rule
) -> DataFrame:
    """Add the airport code, calendar features, lags and rolling means.

    Lags and means are row-based rather than time-based, so they span missing hours.
    """
    return with_airport_code(cleaned_df, rule).withColumns(
        {
            **calendar_features("hour_ts"),
            **series.lag_features(*STATION_HOUR_KEY, LAG_COLUMNS, LAG_OFFSETS),
            **series.rolling_means(
                *STATION_HOUR_KEY, ROLLING_COLUMNS, ROLLING_WINDOW_SIZES
            ),
        }
    )


def with_interactions(weather: DataFrame) -> DataFrame:
    """Add interaction features, each the product of a measurement and a flag."""
    return weather.withColumns(
        {
            name: F.col(measure) * F.col(flag)
            for name, (measure, flag) in INTERACTIONS.items()
        }
    )


def clock_window_features(filled_df: DataFrame) -> DataFrame:
    """Compute time-based lags and rolling means, with the row count of each rolling window."""
    lag_windows = {
        n: series.hour_range_window("icao", "hour_no", -n, -n) for n in LAG_OFFSETS
    }
    rolling_windows = {
        n: series.hour_range_window("icao", "hour_no", 1 - n, 0)
        for n in ROLLING_WINDOW_SIZES
    }
    return filled_df.withColumn("hour_no", hour_number(F.col("hour_ts"))).select(
        *STATION_HOUR_KEY,
        *(
            F.max(name).over(lag_windows[n]).alias(lag_column_name(name, n))
            for name in LAG_COLUMNS
            for n in lag_windows
        ),
        *(
            F.avg(name).over(rolling_windows[n]).alias(rolling_column_name(name, n))
            for name in ROLLING_COLUMNS
            for n in rolling_windows
        ),
        *(
            F.count("*").over(rolling_windows[n]).cast("int").alias(f"n_hours{n}")
            for n in rolling_windows
        ),
    )
