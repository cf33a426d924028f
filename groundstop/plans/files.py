"""Jobs that process raw weather files and flight archives, stored in a folder or a table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.config import DEFAULTS, Settings
from groundstop.operators.deliveries import find_duplicate_files
from groundstop.plans.flights import filter_flights
from groundstop.plans.inputs import JobInputs
from groundstop.plans.weather import clean_weather
from groundstop.sources.delimited import inspect_files, get_rejected_files
from groundstop.sources.flight_archives import FLIGHT_ARCHIVE
from groundstop.sources.weather_files import (
    WEATHER_FILE,
    detect_header_drift,
    scan_weather_files,
)


def read_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read weather files with differing headers into one raw table, skipping invalid files."""
    return scan_weather_files(JobInputs(spark, data_dir).weather_files()).records


def weather_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weather files that are empty, unreadable or missing a required column."""
    return get_rejected_files(
        inspect_files(JobInputs(spark, data_dir).weather_files(), WEATHER_FILE)
    )


def weather_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct weather file header and the missing columns that fall back to defaults."""
    return detect_header_drift(JobInputs(spark, data_dir).weather_files())


def clean_weather_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and write the cleaned hourly weather table directly from raw files."""
    return clean_weather(spark, data_dir, out_dir, replace(settings, from_files=True))


def flight_archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flight archives that cannot be loaded, with the reject reason."""
    return get_rejected_files(
        inspect_files(JobInputs(spark, data_dir).flight_archives(), FLIGHT_ARCHIVE)
    )


def load_flights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read the ZIP archives and write one carrier's departures from the target airports."""
    return filter_flights(spark, data_dir, out_dir, replace(settings, from_files=True))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a new name, which causes their rows to be double-counted."""
    inputs = JobInputs(spark, data_dir)
    weather = inputs.weather_files().withColumn("kind", F.lit("weather"))
    flights = inputs.flight_archives().withColumn("kind", F.lit("flights"))
    return find_duplicate_files(weather.unionByName(flights))
