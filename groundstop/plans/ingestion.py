"""Jobs that plan weather file ingestion and write the files to the landing folder."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.config import DEFAULTS, Settings
from groundstop.functions.times import time_literal
from groundstop.operators import stations
from groundstop.plans.inputs import JobInputs
from groundstop.plans.weather import clean_weather
from groundstop.session import output_folder
from groundstop.sources import downloads, landing, schemas
from groundstop.sources.folders import list_files
from groundstop.sources.tables import csv_path, has_table, write_csv, write_table
from groundstop.sources.weather_files import landing_folder

log = logging.getLogger(__name__)

DOWNLOAD_LOG = "download_log"


def _build_station_list(inputs: JobInputs) -> DataFrame:
    return stations.prepare_stations(inputs.table(schemas.STATIONS), inputs.targets)


def _manifest(inputs: JobInputs, station_list: DataFrame | None = None) -> DataFrame:
    station_list = _build_station_list(inputs) if station_list is None else station_list
    remote_files = inputs.table(schemas.REMOTE_FILES)
    return stations.build_fetch_manifest(
        station_list, remote_files, inputs.settings.years
    )


def _get_landed_files(inputs: JobInputs) -> DataFrame:
    if inputs.settings.from_files:
        return list_files(inputs.spark, landing_folder(inputs.data_dir))
    return inputs.table(schemas.OBSERVATIONS).select(
        F.col("source_file").alias("file_name")
    )


def prepare_stations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter the station catalogue to the target airports and write it as Parquet and CSV."""
    folder = output_folder(spark, out_dir)
    name = schemas.STATION_LIST.name
    df = write_table(
        _build_station_list(JobInputs(spark, data_dir, settings)), folder, name
    )
    write_csv(df, csv_path(folder, name))
    return df


def fetch_manifest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the candidate station-year files for each airport-year, in priority order."""
    return _manifest(JobInputs(spark, data_dir, settings))


def plan_ingestion(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    station_list: DataFrame | None = None,
) -> DataFrame:
    """List the pending airport-years and the station to fetch each one from.

    Landed files are identified from the observations table, or from the landing folder when
    `from_files` is set. Pass the output of `prepare_stations` as `station_list` to avoid
    rebuilding it from the catalogue.
    """
    inputs = JobInputs(spark, data_dir, settings)
    pending = stations.pending_files(
        _manifest(inputs, station_list), _get_landed_files(inputs)
    )
    return stations.first_available_station(pending)


def ingestion_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether weather data has landed or is available for each target airport and year."""
    inputs = JobInputs(spark, data_dir, settings)
    reports = inputs.raw_reports().withColumnRenamed("file_name", "source_file")
    return stations.ingestion_status(
        inputs.targets, _manifest(inputs), reports, settings.years
    )


def download_station_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    station_list: DataFrame | None = None,
) -> DataFrame:
    """Download missing airport-years to `<out_dir>/weather_files` and return a log row for each.

    Downloads from the `source_url` setting, or replays `remote_responses` if it is unset. A failed
    download falls back to the airport's next station. The `remote_files` table is optional here:
    it only avoids requests for files that the source does not have.
    """
    inputs = JobInputs(spark, data_dir, settings)
    folder = output_folder(spark, out_dir)
    has_remote_listing = has_table(spark, data_dir, schemas.REMOTE_FILES)
    remote_files = inputs.table(schemas.REMOTE_FILES) if has_remote_listing else None
    station_list = _build_station_list(inputs) if station_list is None else station_list
    manifest = stations.build_fetch_manifest(station_list, remote_files, settings.years)
    pending = stations.pending_files(manifest, _get_landed_files(inputs))
    target_dir = landing_folder(folder)
    if settings.source_url is None:
        results = downloads.download_from_recorded_responses(
            pending, inputs.table(schemas.REMOTE_RESPONSES), target_dir
        )
    else:
        connections = settings.download_connections
        results = downloads.download_from_url(
            pending, settings.source_url, target_dir, connections
        )
    download_log = write_table(results, folder, DOWNLOAD_LOG)
    if n_failed := download_log.filter("outcome = 'failed'").count():
        log.warning(
            "No station answered for %d airport-years; see %s.", n_failed, DOWNLOAD_LOG
        )
    return download_log


def backfill_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Download the missing airport-years and clean them together with previously landed data."""
    folder = output_folder(spark, out_dir)
    station_list = prepare_stations(spark, data_dir, folder, settings)
    download_station_files(spark, data_dir, folder, settings, station_list)
    return clean_weather(
        spark, data_dir, folder, settings, downloaded=landing_folder(folder)
    )


def land_weather_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backlog_end: date = date(2024, 1, 1),
) -> DataFrame:
    """Write delivered weather files to `<out_dir>/weather_files` and read them back for checksums.

    The first pass writes the backlog received before `backlog_end`; the second processes all
    deliveries. `outcome` records whether the second pass 'landed' a file or 'skipped' it because
    it already existed.
    """
    deliveries = JobInputs(spark, data_dir).weather_files()
    folder = landing_folder(output_folder(spark, out_dir))
    landing.land_files(
        deliveries.filter(F.col("received_at") < time_literal(backlog_end)), folder
    )
    return landing.add_file_checksums(landing.land_files(deliveries, folder), folder)
