"""Filtering, auditing and hourly aggregation of flight records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.columns import AIRPORT_HOUR_KEY, METRICS
from groundstop.functions.codes import icao_to_iata
from groundstop.functions.numbers import finite
from groundstop.functions.times import (
    timestamp_at_minute,
    minute_of_day,
    month_label,
    parse_flight_date,
    schedule_timestamp,
)
from groundstop.operators.rollup import Rollup
from groundstop.session import broadcast_if_small

OUTCOMES = ("arr_delay", "cancelled", "diverted")
REPORTED_COLUMNS = ("fl_date", "op_unique_carrier", "origin", "crs_dep_time", *OUTCOMES)
FLIGHT_COLUMNS = ("source_file", *REPORTED_COLUMNS)
FLIGHT_ROLLUP = Rollup(AIRPORT_HOUR_KEY, "n_flights", dict(zip(METRICS, OUTCOMES)))


def target_origins(targets_df: DataFrame) -> DataFrame:
    """Return the IATA codes of the target airports as `origin`, to match flight records."""
    return targets_df.select(icao_to_iata("icao", "drop_first").alias("origin"))


def filter_carrier(flights_df: DataFrame, carrier: str | None) -> DataFrame:
    """Filter flights to `carrier`, or to any non-null carrier if it is None."""
    code = F.col("op_unique_carrier")
    return flights_df.filter(code.isNotNull() if carrier is None else code == carrier)


def filter_origins(flights_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Filter to target origins, broadcasting them if small to avoid a shuffle skewed by hubs."""
    return flights_df.join(
        broadcast_if_small(target_origins(targets_df)), "origin", "left_semi"
    )


def filter_flights(
    flights_df: DataFrame, targets_df: DataFrame, carrier: str | None
) -> DataFrame:
    """Filter flights by carrier and target airport, and select the columns the index needs."""
    filtered_df = filter_origins(filter_carrier(flights_df, carrier), targets_df)
    return filtered_df.withColumns({name: finite(name) for name in OUTCOMES}).select(
        *FLIGHT_COLUMNS
    )


def with_schedule(flights_df: DataFrame) -> DataFrame:
    """Add `scheduled_at` and `hour_ts`, with a `reject_reason` where they are null."""
    day, minute = F.col("_day"), F.col("_minute")
    parsed_columns = {
        "_day": parse_flight_date(F.col("fl_date")),
        "_minute": minute_of_day(F.col("crs_dep_time")),
    }
    return flights_df.withColumns(parsed_columns).select(
        *flights_df.columns,
        timestamp_at_minute(day, minute).alias("scheduled_at"),
        timestamp_at_minute(day, minute - minute % 60).alias("hour_ts"),
        F.when(day.isNull(), "bad_date")
        .when(minute.isNull(), "bad_time")
        .alias("reject_reason"),
    )


def with_airport_hour(filtered_df: DataFrame) -> DataFrame:
    """Key flights by `airport_code` and `hour_ts`, which is null if the schedule is invalid."""
    return with_schedule(filtered_df).withColumnRenamed("origin", "airport_code")


def hourly_flight_metrics(filtered_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute mean arrival delay, cancellation rate and diversion rate per airport and hour."""
    return FLIGHT_ROLLUP.average(with_airport_hour(filtered_df), *group_cols)


def flight_month() -> Column:
    """Return a flight's scheduled month as YYYY-MM, or 'invalid'."""
    scheduled_at = schedule_timestamp(F.col("fl_date"), F.col("crs_dep_time"))
    return F.coalesce(month_label(scheduled_at), F.lit("invalid"))


def summarize_by_month(stored_df: DataFrame) -> DataFrame:
    """Count flights, source files, origins and cancellations per `flight_month`."""
    counts_df = stored_df.groupBy("flight_month", "source_file", "origin").agg(
        F.count("*").alias("flights"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
    )
    return counts_df.groupBy("flight_month").agg(
        F.sum("flights").alias("n_flights"),
        F.count_distinct("source_file").alias("n_files"),
        F.count_distinct("origin").alias("n_origins"),
        F.sum("cancelled").alias("n_cancelled"),
    )


def reconcile_row_counts(
    flights_df: DataFrame, targets_df: DataFrame, carrier: str
) -> DataFrame:
    """Count each source file's rows used by the index, and rejected rows by first failed check."""
    origins_df = (
        target_origins(targets_df).distinct().withColumn("is_target", F.lit(True))
    )
    status = (
        F.when(~F.col("op_unique_carrier").eqNullSafe(carrier), "other_carrier")
        .when(F.isnull("is_target"), "other_origin")
        .otherwise(F.coalesce("reject_reason", F.lit("used")))
    )
    statuses = ("other_carrier", "other_origin", "bad_date", "bad_time", "used")
    is_missing_delay = (F.col("fate") == "used") & finite("arr_delay").isNull()
    return (
        with_schedule(flights_df.join(broadcast_if_small(origins_df), "origin", "left"))
        .withColumn("fate", status)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(F.col("fate") == name).alias(f"n_{name}")
                for name in statuses
            ),
            F.count_if(is_missing_delay).alias("n_used_without_delay"),
        )
    )


def find_duplicate_flights(flights_df: DataFrame) -> DataFrame:
    """Find departures with duplicate records and flag those with conflicting outcomes."""
    n_rows = F.count("scheduled_at")
    conflict_checks = [
        F.count(value).between(1, n_rows - 1) | ~F.min(value).eqNullSafe(F.max(value))
        for value in map(finite, OUTCOMES)
    ]
    return (
        with_schedule(flights_df.filter(F.isnotnull("op_carrier_fl_num")))
        .groupBy("op_unique_carrier", "op_carrier_fl_num", "origin", "scheduled_at")
        .agg(
            n_rows.alias("n_rows"),
            F.greatest(*conflict_checks).alias("is_conflicting"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("n_rows") > 1)
    )
