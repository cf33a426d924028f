"""Descriptive analyses of the relationship between weather and flight disruption.

Every input has one row per airport and hour, and weather inputs must include `airport_code`.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.columns import (
    AIRPORT_HOUR_KEY,
    FLAG_COLUMNS,
    LABEL,
    LAG_COLUMNS,
    METRICS,
    STATION_HOUR_KEY,
)
from groundstop.functions.codes import icao_to_iata
from groundstop.functions.numbers import round_for_comparison
from groundstop.functions.statistics import correlation, deviation
from groundstop.functions.times import floor_hour, hour_number, is_zone_name, to_utc
from groundstop.operators.series import consecutive_run_id
from groundstop.session import create_small_dataframe

HIGH_WIND_MS = 15.0
CONDITION_COLUMNS = ("wind_speed_ms", *FLAG_COLUMNS)
WORST_HOURS = 10
MAX_OFFSET_HOURS = 12


def _high_wind() -> Column:
    return round_for_comparison("wind_speed_ms") > HIGH_WIND_MS


def join_coverage(weather_df: DataFrame, flight_hours_df: DataFrame) -> DataFrame:
    """Count weather hours, flight hours and matched hours per airport code."""
    join_keys = list(AIRPORT_HOUR_KEY)
    joined_df = weather_df.select(*join_keys, F.lit(True).alias("in_weather")).join(
        flight_hours_df.select(*join_keys, F.lit(True).alias("in_flights")),
        join_keys,
        "full",
    )
    counts_df = joined_df.groupBy("airport_code").agg(
        F.count("in_weather").alias("n_weather_hours"),
        F.count("in_flights").alias("n_flight_hours"),
        F.count_if(F.col("in_weather") & F.col("in_flights")).alias("n_matched"),
    )
    return counts_df.withColumn(
        "matched_share", F.try_divide("n_matched", "n_flight_hours")
    )


def with_utc_hour(flight_hours_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add `icao` and `utc_hour` to each local hour, dropping airports with an unknown time zone."""
    timezones_df = targets_df.filter(is_zone_name(F.col("tz_name"))).select(
        icao_to_iata("icao", "drop_first").alias("airport_code"), "icao", "tz_name"
    )
    utc_hour = floor_hour(to_utc(F.col("hour_ts"), F.col("tz_name")))
    return (
        flight_hours_df.join(timezones_df, "airport_code")
        .withColumn("utc_hour", utc_hour)
        .drop("tz_name")
    )


def local_time_join(
    weather_df: DataFrame, disruption_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Join each local flight hour to the weather for the corresponding UTC hour."""
    utc_weather_df = weather_df.drop("airport_code").withColumnRenamed(
        "hour_ts", "utc_hour"
    )
    return with_utc_hour(disruption_df, targets_df).join(
        utc_weather_df, ["icao", "utc_hour"]
    )


def get_top_delay_hours(joined_df: DataFrame, limit: int = WORST_HOURS) -> DataFrame:
    """Return each airport's top hours by mean delay. Spark applies the limit before shuffling."""
    rank_window = Window.partitionBy("airport_code").orderBy(
        round_for_comparison("avg_arr_delay").desc(), "hour_ts"
    )
    return (
        joined_df.filter(F.isnotnull("avg_arr_delay"))
        .withColumn("delay_rank", F.row_number().over(rank_window))
        .filter(F.col("delay_rank") <= limit)
    )


def weather_conditions() -> Column:
    """Return an array of the hour's weather condition names, or ['none'] if there are none."""
    predicates = {flag.removeprefix("is_"): F.col(flag) > 0 for flag in FLAG_COLUMNS}
    predicates["high_wind"] = _high_wind()
    conditions = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in predicates.items()))
    )
    return F.when(F.size(conditions) > 0, conditions).otherwise(F.array(F.lit("none")))


def disruption_by_condition(joined_df: DataFrame) -> DataFrame:
    """Average the metrics and index per weather condition. An hour can count towards several."""
    return (
        joined_df.withColumn("weather_condition", F.explode(weather_conditions()))
        .groupBy("weather_condition")
        .agg(
            F.count("*").alias("n_hours"),
            *(F.avg(metric).alias(metric) for metric in METRICS),
            F.avg(LABEL).alias("avg_index"),
        )
    )


def disruption_by_weather_event(
    weather_df: DataFrame, disruption_df: DataFrame
) -> DataFrame:
    """Aggregate disruption per run of consecutive hours with fog, snow, thunder or high wind."""
    is_adverse = (F.greatest("is_fog", "is_snow", "is_thunder") > 0) | _high_wind()
    return (
        weather_df.filter(is_adverse)
        .select("icao", *AIRPORT_HOUR_KEY)
        .join(
            disruption_df.select(*AIRPORT_HOUR_KEY, "n_flights", LABEL),
            list(AIRPORT_HOUR_KEY),
            "left",
        )
        .withColumn("spell", consecutive_run_id(*STATION_HOUR_KEY))
        .groupBy("icao", "spell")
        .agg(
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
            F.count("*").alias("n_hours"),
            F.count("n_flights").alias("n_flight_hours"),
            F.avg(LABEL).alias("avg_index"),
            F.max(LABEL).alias("max_index"),
        )
        .drop("spell")
    )


def feature_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean, stddev and correlation with the index. Assumes no nulls."""
    summary_df = (
        df.unpivot(LABEL, list(features), "feature_name", "value")
        .groupBy("feature_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("value").alias("feature_mean"),
            deviation("value").alias("feature_std"),
            correlation("value", LABEL).alias("correlation"),
        )
    )
    names_df = create_small_dataframe(
        df.sparkSession, zip(features), "feature_name string"
    )
    return names_df.join(summary_df, "feature_name", "left").fillna({"n_rows": 0})


def lead_lag(
    weather_df: DataFrame,
    disruption_df: DataFrame,
    measures: Sequence[str] = LAG_COLUMNS,
    max_offset: int = MAX_OFFSET_HOURS,
) -> DataFrame:
    """Correlate the index with each measure at leads and lags of up to `max_offset` hours.

    Uses a binned range join: bins are as wide as the offset range, so each flight hour joins to
    at most two bins. It is therefore shuffled at most twice rather than once per offset.
    """
    bin_size = 2 * max_offset + 1
    hour_no = hour_number(F.col("hour_ts"))
    bins = F.sequence(
        F.floor((hour_no - max_offset) / bin_size),
        F.floor((hour_no + max_offset) / bin_size),
    )
    binned_flights_df = disruption_df.filter(F.isnotnull(LABEL)).select(
        "airport_code",
        F.explode(bins).alias("block"),
        hour_no.alias("flight_hour"),
        LABEL,
    )
    binned_weather_df = weather_df.select(
        "airport_code",
        F.floor(hour_no / bin_size).alias("block"),
        hour_no.alias("hour_no"),
        *measures,
    )
    summary_df = (
        binned_flights_df.join(binned_weather_df, ["airport_code", "block"])
        .withColumn(
            "offset_hours", (F.col("hour_no") - F.col("flight_hour")).cast("int")
        )
        .filter(F.abs("offset_hours") <= max_offset)
        .unpivot(["offset_hours", LABEL], list(measures), "measure", "value")
        .filter(F.isnotnull("value"))
        .groupBy("measure", "offset_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            correlation("value", LABEL).alias("correlation"),
        )
    )
    grid = product(measures, range(-max_offset, max_offset + 1))
    grid_df = create_small_dataframe(
        weather_df.sparkSession, grid, "measure string, offset_hours int"
    )
    return grid_df.join(summary_df, ["measure", "offset_hours"], "left").fillna(
        {"n_pairs": 0}
    )
