"""Append-only jobs that process each input independently, with exactly-once output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from groundstop.columns import SCORE_COLUMNS
from groundstop.config import DEFAULTS, Settings
from groundstop.models.base import Model
from groundstop.operators.decode import decode_observations
from groundstop.operators.scenarios import with_scenario_features
from groundstop.sources import folders
from groundstop.sources.delimited import get_rejected_files
from groundstop.sources.weather_files import WEATHER_FILE, scan_weather_files
from groundstop.streaming.base import StreamJob


class WeatherFileStream(StreamJob):
    """Appends decoded reports from new weather files and records invalid files as rejects."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        super().__init__(spark, folder, settings)
        self._landing: str | None = None
        self._slot = uuid.uuid4()

    def watch(self, landing_folder: str, every: str | None = None) -> StreamingQuery:
        """Start ingesting files from a landing folder."""
        self._landing = landing_folder
        files_df = folders.read_folder_stream(
            self.spark, landing_folder, WEATHER_FILE.pattern
        )
        return self.start(files_df, every=every)

    def read(self) -> DataFrame:
        return self._appended("reports")

    def rejects(self) -> DataFrame:
        return self._appended("rejects")

    def _writer(self, files_df: DataFrame) -> DataStreamWriter:
        complete_files_df = files_df.filter(folders.name_matches(WEATHER_FILE.pattern))
        return complete_files_df.writeStream.foreachBatch(self._process)

    def _process(self, files_df: DataFrame, batch_id: int) -> None:
        if self._landing:
            files_df = files_df.unionByName(self._new_empty_files(batch_id))
        scan = scan_weather_files(files_df, self._slot)
        lineage_columns = ("file_name", "record_no")
        reports_df = decode_observations(
            scan.records, self.settings.precip_cap_mm, lineage_columns
        )
        self._append("reports", batch_id, reports_df)
        self._append("rejects", batch_id, get_rejected_files(scan.verdicts))

    def _new_empty_files(self, batch_id: int) -> DataFrame:
        empty_files_df = folders.list_empty_files(
            self.spark, self._landing, WEATHER_FILE.pattern
        )
        if batch_id == 0:
            return empty_files_df
        prior_rejects_df = self.spark.read.parquet(f"{self.folder}/rejects").filter(
            f"batch < {batch_id:d}"
        )
        return empty_files_df.join(prior_rejects_df, "file_name", "left_anti")


class ScenarioStream(StreamJob):
    """Scores each what-if scenario with the saved model and appends the result."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder, settings)
        self._model = model

    def read(self) -> DataFrame:
        return self._appended("answers")

    def _writer(self, scenarios_df: DataFrame) -> DataStreamWriter:
        scored_df = self._model.score(
            with_scenario_features(scenarios_df), self.settings.scale
        )
        output_df = scored_df.select(
            "scenario_id", "airport_code", "received_at", *SCORE_COLUMNS
        )
        return output_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/answers"
        )
