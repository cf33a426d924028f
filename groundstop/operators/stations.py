"""Match weather stations to the target airports and identify files pending download."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundstop.functions.codes import pad_wban, station_id


def filter_stations(catalogue: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter the station catalogue to the target airports. An airport may have several rows."""
    return catalogue.join(targets.select("icao"), "icao", "left_semi")


def prepare_stations(catalogue: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the target airports' catalogue rows with normalised IDs."""
    return filter_stations(catalogue, targets).select(
        "line_no",
        "usaf",
        pad_wban(F.col("wban")).alias("wban"),
        "icao",
        "station_name",
        station_id(F.col("usaf"), F.col("wban")).alias("station_id"),
    )


def _expand_by_year(airports: DataFrame, years: Sequence[int]) -> DataFrame:
    yearly_df = airports.withColumn(
        "data_year", F.explode(F.lit(list(years)).cast("array<int>"))
    )
    return yearly_df.withColumn(
        "target_file", F.format_string("%s_%d.csv", "icao", "data_year")
    )


def _with_availability(
    candidates: DataFrame, remote_files: DataFrame | None
) -> DataFrame:
    if remote_files is None:
        return candidates.withColumn("is_available", F.lit(True))
    available_df = (
        remote_files.select("remote_path")
        .distinct()
        .withColumn("is_available", F.lit(True))
    )
    return candidates.join(available_df, "remote_path", "left").fillna(
        {"is_available": False}
    )


def build_fetch_manifest(
    stations: DataFrame, remote_files: DataFrame | None, years: Sequence[int]
) -> DataFrame:
    """List the candidate station files for each airport-year, numbered in download attempt order.

    If `remote_files` is None, every candidate is assumed to be available.
    """
    candidates = _expand_by_year(
        stations.filter(F.isnotnull("station_id")), years
    ).withColumn("remote_path", F.format_string("%d/%s.csv", "data_year", "station_id"))
    attempt_window = Window.partitionBy("target_file").orderBy("line_no")
    return _with_availability(candidates, remote_files).select(
        "line_no",
        "data_year",
        "icao",
        "station_id",
        "remote_path",
        "target_file",
        F.row_number().over(attempt_window).alias("attempt_no"),
        "is_available",
    )


def pending_files(manifest: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return available candidates whose target is not a `file_name` in `landed_files`."""
    landed_names = landed_files.select(
        F.col("file_name").alias("target_file")
    ).distinct()
    return manifest.filter("is_available").join(
        landed_names, "target_file", "left_anti"
    )


def first_available_station(pending_df: DataFrame) -> DataFrame:
    """Select the first candidate in catalogue order for each target file."""
    return pending_df.groupBy("target_file", "icao", "data_year").agg(
        F.min_by("station_id", "line_no").alias("station_id"),
        F.min_by("remote_path", "line_no").alias("remote_path"),
    )


def ingestion_status(
    targets: DataFrame,
    manifest: DataFrame,
    observations: DataFrame,
    years: Sequence[int],
) -> DataFrame:
    """Classify each target airport-year as landed, pending, no_file or no_station."""
    report_counts = observations.groupBy(F.col("source_file").alias("target_file")).agg(
        F.count("*").alias("n_reports")
    )
    station_counts = (
        manifest.select("target_file", "station_id", "is_available")
        .distinct()
        .groupBy("target_file")
        .agg(
            F.count("*").alias("n_stations"),
            F.count_if("is_available").alias("n_available"),
        )
    )
    count_cols = ["n_reports", "n_stations", "n_available"]
    status = (
        F.when(F.col("n_reports") > 0, "landed")
        .when(F.col("n_available") > 0, "pending")
        .when(F.col("n_stations") > 0, "no_file")
        .otherwise("no_station")
    )
    return (
        _expand_by_year(targets.select("icao"), years)
        .join(report_counts, "target_file", "left")
        .join(station_counts, "target_file", "left")
        .fillna(0, count_cols)
        .select("icao", "data_year", *count_cols, status.alias("status"))
    )
