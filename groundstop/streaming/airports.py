"""Streaming tables with one current row per airport. Per-airport state is small and never expires."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from groundstop.columns import MEASUREMENT_COLUMNS
from groundstop.config import DEFAULTS, Settings
from groundstop.incremental.features import LOOKBACK_ROWS
from groundstop.incremental.table import PartitionedTable
from groundstop.models.base import Model
from groundstop.operators import weather
from groundstop.operators.decode import decode_observations
from groundstop.operators.weather import WEATHER_ROLLUP, filter_timestamped_reports
from groundstop.session import checkpoint
from groundstop.sources.schemas import build_schema
from groundstop.streaming.base import StreamJob

_CONDITIONS_TYPES = {
    "icao": "string",
    "n_reports": "bigint",
    "last_observed_at": "timestamp_ntz",
    **dict.fromkeys(MEASUREMENT_COLUMNS, "double"),
}
_NOWCAST_TYPES = {
    "icao": "string",
    "hour_ts": "timestamp_ntz",
    "airport_code": "string",
    "wind_speed_ms_lag3": "double",
    "wind_speed_ms_roll12": "double",
    "raw_prediction": "double",
    "score": "double",
    "band": "string",
}


def _regional_table(
    spark: SparkSession, folder: str, types: dict[str, str]
) -> PartitionedTable:
    """Return a table partitioned by world region (the first letter of the ICAO code)."""
    return PartitionedTable(
        spark, folder, build_schema(types), "region", F.substring("icao", 1, 1)
    )


class LatestConditionsStream(StreamJob):
    """Maintains the latest value of each measurement per airport, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        super().__init__(spark, folder, settings)
        self._conditions = _regional_table(
            spark, f"{folder}/conditions", _CONDITIONS_TYPES
        )

    def read(self) -> DataFrame:
        return self._conditions.read()

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        # Structs compare field by field, so max picks the latest time, then the larger value.
        latest_values = [
            F.max(F.when(F.isnotnull(name), F.struct("observed_at", name)))[name].alias(
                name
            )
            for name in MEASUREMENT_COLUMNS
        ]
        conditions_df = (
            filter_timestamped_reports(decode_observations(raw_df))
            .groupBy("icao")
            .agg(
                F.count("*").alias("n_reports"),
                F.max("observed_at").alias("last_observed_at"),
                *latest_values,
            )
        )
        return conditions_df.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        # Materialize even already-applied batches: Spark only commits state for computed batches.
        self._conditions.upsert(batch_id, checkpoint(updates_df), ["icao"])


def prune_hourly_totals(totals_df: DataFrame) -> DataFrame:
    """Keep only the hourly totals needed to compute each airport's latest features.

    Retains the lookback window and, for each measurement, the last earlier row with a value to
    forward-fill from. Both only advance in time, so late reports never require a pruned total.
    """
    latest_first = Window.partitionBy("icao").orderBy(F.desc("hour_ts"))
    rows_back = F.col("rows_back")
    beyond_lookback = rows_back > LOOKBACK_ROWS
    fill_source_conditions = [
        rows_back
        == F.min(F.when(beyond_lookback & (F.col(f"{name}_n") > 0), rows_back)).over(
            latest_first
        )
        for name in MEASUREMENT_COLUMNS
    ]
    return (
        totals_df.withColumn("rows_back", F.row_number().over(latest_first) - 1)
        .withColumn("matters", reduce(or_, fill_source_conditions, ~beyond_lookback))
        .filter("matters")
        .select(totals_df.columns)
    )


class NowcastStream(StreamJob):
    """Maintains the saved model's score for each airport's latest hour."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder, settings)
        self._model = model
        self._recent = _regional_table(
            spark, f"{folder}/recent_hours", WEATHER_ROLLUP.total_types
        )
        self._scores = _regional_table(spark, f"{folder}/scores", _NOWCAST_TYPES)

    def read(self) -> DataFrame:
        return self._scores.read()

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        reports_df = weather.with_report_hour(
            decode_observations(raw_df, self.settings.precip_cap_mm)
        )
        return reports_df.writeStream.foreachBatch(self._update)

    def _update(self, reports_df: DataFrame, batch_id: int) -> None:
        def merge_totals(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return prune_hourly_totals(
                WEATHER_ROLLUP.combine(stored_df.unionByName(new_df))
            )

        totals_df = checkpoint(WEATHER_ROLLUP.totals(reports_df))
        self._recent.merge(batch_id, totals_df, merge_totals)
        affected_df = self._recent.read().join(
            totals_df.select("icao").distinct(), "icao", "left_semi"
        )
        self._scores.upsert(batch_id, self._score_latest(affected_df), ["icao"])

    def _score_latest(self, totals_df: DataFrame) -> DataFrame:
        hourly_df = totals_df.withColumns(WEATHER_ROLLUP.means_of_totals())
        filled_df = weather.fill_weather(hourly_df, "airport")
        airport_window = Window.partitionBy("icao").orderBy("hour_ts")
        latest_df = (
            weather.with_features(filled_df, self.settings.code_rule)
            .withColumn("next_hour", F.lead("hour_ts").over(airport_window))
            .filter(F.isnull("next_hour"))
        )
        return self._model.score(
            weather.with_interactions(latest_df), self.settings.scale
        )
