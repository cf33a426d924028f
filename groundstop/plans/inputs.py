"""Input tables and the intermediate DataFrames that many jobs derive from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.columns import (
    FEATURES,
    INTERACTIONS,
    STATION_HOUR_KEY,
    WEATHER_FEATURES,
)
from groundstop.config import DEFAULTS, Settings, SplitRule
from groundstop.functions.times import calendar_features
from groundstop.models.boosting import LabelSummary, read_model_metadata
from groundstop.models.tree_tables import SavedModel
from groundstop.operators import flights, impact, index, training, weather
from groundstop.operators.decode import decode_observations
from groundstop.session import checkpoint, run_concurrently, create_small_dataframe
from groundstop.sources import folders, schemas, storage
from groundstop.sources.delimited import ScanResult
from groundstop.sources.flight_archives import FLIGHT_ARCHIVE, scan_flight_archives
from groundstop.sources.tables import has_table, read_table
from groundstop.sources.weather_files import (
    WEATHER_FILE,
    landing_folder,
    scan_weather_files,
)


class JobInputs:
    """Reads tables from `data_dir` and builds derived DataFrames. Nothing is cached across jobs."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        if settings.scale_from_model:
            labels = LabelSummary(
                **read_model_metadata(spark, settings.trained_model)["labels"]
            )
            scale = replace(settings.scale, low=labels.low, high=labels.high)
            settings = replace(settings, scale=scale)
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings

    def table(self, table: schemas.TableSpec) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    @cached_property
    def targets(self) -> DataFrame:
        """The `icao` codes of the target airports."""
        if self.settings.airports is None:
            return self.table(schemas.TARGET_AIRPORTS).select("icao")
        return create_small_dataframe(
            self.spark, zip(sorted(set(self.settings.airports))), "icao string"
        )

    def weather_files(self) -> DataFrame:
        table = schemas.WEATHER_FILES
        pattern = WEATHER_FILE.pattern
        return folders.read_raw_files(self.spark, self.data_dir, table, pattern)

    def flight_archives(self) -> DataFrame:
        table = schemas.FLIGHT_ARCHIVES
        pattern = FLIGHT_ARCHIVE.pattern
        return folders.read_raw_files(self.spark, self.data_dir, table, pattern)

    def raw_reports(self) -> DataFrame:
        if self.settings.from_files:
            return scan_weather_files(
                WEATHER_FILE.require(self.weather_files())
            ).records
        return self.table(schemas.OBSERVATIONS)

    def raw_flights(self) -> DataFrame:
        if self.settings.from_files:
            return scan_flight_archives(
                FLIGHT_ARCHIVE.require(self.flight_archives())
            ).records
        return self.table(schemas.FLIGHTS)

    def scan_own_flights(self, archives: DataFrame) -> ScanResult:
        """Scan raw archives for the configured carrier's departures from the target airports."""
        return scan_flight_archives(archives, self.targets, self.settings.carrier)

    def history(self, with_line_no: bool = False) -> DataFrame:
        """Read `score_history`, falling back to the predictions written by training."""
        tables = (schemas.SCORE_HISTORY, schemas.PREDICTIONS)
        table = next(
            (t for t in tables if has_table(self.spark, self.data_dir, t)), tables[0]
        )
        return self.table(table if with_line_no else table.without("line_no"))

    def model_folder(self) -> str:
        """Return the folder containing the scoring model's tables."""
        if not self.settings.trained_model:
            return self.data_dir
        read_model_metadata(self.spark, self.settings.trained_model)
        return self.settings.trained_model

    def saved_model(self) -> SavedModel:
        return SavedModel.load(
            self.spark, self.model_folder(), self.settings.max_model_nodes
        )

    def decoded(self) -> DataFrame:
        return decode_observations(self.raw_reports(), self.settings.precip_cap_mm)

    def decoded_with(self, download_dir: str) -> DataFrame:
        """Union decoded reports with those in `download_dir`, which are flagged `is_downloaded`."""
        files = folders.read_folder(self.spark, download_dir, WEATHER_FILE.pattern)
        new_df = decode_observations(
            scan_weather_files(files).records, self.settings.precip_cap_mm
        )
        new_df = new_df.withColumn("is_downloaded", F.lit(True))
        landing_path, download_path = (
            storage.qualify_path(self.spark, f)
            for f in (landing_folder(self.data_dir), download_dir)
        )
        if self.settings.from_files and landing_path == download_path:
            return new_df
        return new_df.unionByName(self.decoded(), allowMissingColumns=True)

    def hourly_weather(self) -> DataFrame:
        return weather.hourly_weather(self.decoded())

    def cleaned_weather(self, columns: Sequence[str] = WEATHER_FEATURES) -> DataFrame:
        """Return imputed hourly weather, reading and decoding only the fields `columns` need."""
        hourly = checkpoint(self.hourly_weather().select(*STATION_HOUR_KEY, *columns))
        return weather.fill_weather(hourly, self.settings.fill_scope)

    def weather_features(self) -> DataFrame:
        return weather.with_features(self.cleaned_weather(), self.settings.code_rule)

    def filtered_flights(self) -> DataFrame:
        if self.settings.from_files:
            return self.scan_own_flights(
                FLIGHT_ARCHIVE.require(self.flight_archives())
            ).records
        return flights.filter_flights(
            self.raw_flights(), self.targets, self.settings.carrier
        )

    def flight_metrics(self) -> DataFrame:
        return flights.hourly_flight_metrics(self.filtered_flights())

    def disruption(self) -> DataFrame:
        metrics = checkpoint(self.flight_metrics())
        return index.apply_index(metrics, index.fit_index(metrics))

    def both_sides(
        self,
        build_weather: Callable[[], DataFrame],
        build_flights: Callable[[], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        """Build hourly weather and flight tables concurrently, adding `airport_code` to weather."""
        weather_df, flights_df = run_concurrently(
            self.spark, [build_weather, build_flights]
        )
        return (
            weather.with_airport_code(weather_df, self.settings.code_rule),
            flights_df,
        )

    def weather_and_disruption(
        self, columns: Sequence[str] = WEATHER_FEATURES
    ) -> tuple[DataFrame, DataFrame]:
        return self.both_sides(partial(self.cleaned_weather, columns), self.disruption)

    def label(self, cleaned: DataFrame, disruption: DataFrame) -> DataFrame:
        """Build the configured features and label for the hours that have a disruption row."""
        df = weather.with_interactions(
            weather.with_features(cleaned, self.settings.code_rule)
        )
        if self.settings.align_clocks:
            joined = impact.local_time_join(
                df, disruption, self.table(schemas.TARGET_AIRPORTS)
            )
            joined = joined.withColumns(calendar_features("hour_ts"))
        else:
            joined = training.join_weather_disruption(df, disruption)
        feature_names = (
            (*FEATURES, *INTERACTIONS) if self.settings.interactions else FEATURES
        )
        return training.labelled_hours(joined, feature_names)

    def labelled_hours(self) -> DataFrame:
        return self.label(*self.weather_and_disruption())

    def training_set(self, split_by: SplitRule | None = None) -> training.TrainingSet:
        split_by = split_by or self.settings.split_by
        return training.training_set(
            self.labelled_hours(), split_by, self.settings.train_fraction
        )
