"""Jobs that filter, validate and aggregate flight data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundstop.config import DEFAULTS, Settings
from groundstop.operators import flights, sketches
from groundstop.plans.inputs import JobInputs
from groundstop.session import output_folder
from groundstop.sources.schemas import FILTERED_FLIGHTS, NUMBERED_FLIGHTS
from groundstop.sources.tables import write_table


def filter_flights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter to one carrier's departures from the target airports and write the result."""
    filtered = JobInputs(spark, data_dir, settings).filtered_flights()
    return write_table(filtered, output_folder(spark, out_dir), FILTERED_FLIGHTS.name)


def schedule_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each flight's date and HHMM time into a timestamp, with a reject reason on failure."""
    return flights.with_schedule(
        JobInputs(spark, data_dir, settings).raw_flights()
    ).select(
        "origin", "fl_date", "crs_dep_time", "scheduled_at", "hour_ts", "reject_reason"
    )


def flight_row_accounting(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile row counts per archive: rows used for the index and rows excluded, by reason."""
    inputs = JobInputs(spark, data_dir, settings)
    return flights.reconcile_row_counts(
        inputs.raw_flights(), inputs.targets, settings.carrier
    )


def repeated_flights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find departures counted more than once in the index, and flag conflicting duplicates."""
    inputs = JobInputs(spark, data_dir, settings)
    carrier_flights = flights.filter_carrier(
        inputs.table(NUMBERED_FLIGHTS), settings.carrier
    )
    return flights.find_duplicate_flights(
        flights.filter_origins(carrier_flights, inputs.targets)
    )


def hourly_flight_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean delay, cancellation rate and diversion rate per airport and hour."""
    return JobInputs(spark, data_dir, settings).flight_metrics()


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each airport's median and tail arrival delays, which hourly means hide."""
    return sketches.delay_quantiles(
        JobInputs(spark, data_dir, settings).filtered_flights()
    )


def approx_hour_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct airport-hours per carrier, for table sizing."""
    return sketches.hour_coverage(JobInputs(spark, data_dir, settings).raw_flights())
