"""Hourly aggregate tables that accept arbitrarily late data.

With unbounded lateness, a streaming aggregation could never evict state. These queries are
therefore stateless: each batch is aggregated to hourly totals, which are merged into the
affected daily partitions of the stored table.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from groundstop.columns import AIRPORT_HOUR_KEY, LABEL
from groundstop.config import DEFAULTS, Settings
from groundstop.incremental.hourly import HourlyTotals, daily_table
from groundstop.operators.decode import decode_observations
from groundstop.operators.flights import (
    FLIGHT_ROLLUP,
    filter_flights,
    with_airport_hour,
)
from groundstop.operators.index import IndexState, apply_index
from groundstop.operators.rollup import Rollup
from groundstop.operators.weather import (
    WEATHER_ROLLUP,
    with_airport_code,
    with_report_hour,
)
from groundstop.session import checkpoint
from groundstop.streaming.base import StreamJob


class HourlyWeatherStream(StreamJob):
    """Maintains hourly weather means from a stream of raw reports."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        super().__init__(spark, folder, settings)
        self._hours = HourlyTotals(spark, f"{folder}/hours", [WEATHER_ROLLUP])

    def read(self) -> DataFrame:
        return self._hours.table.read().select(*WEATHER_ROLLUP.columns)

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        reports_df = with_report_hour(
            decode_observations(raw_df, self.settings.precip_cap_mm)
        )
        return reports_df.writeStream.foreachBatch(self._add)

    def _add(self, reports_df: DataFrame, batch_id: int) -> None:
        self._hours.add(batch_id, WEATHER_ROLLUP.totals(reports_df))


class DisruptionIndexStream(StreamJob):
    """Maintains hourly flight metrics and their disruption index, using a fixed `IndexState`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        targets_df: DataFrame,
        state: IndexState,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder, settings)
        self._targets = targets_df
        self._hours = HourlyTotals(
            spark,
            f"{folder}/hours",
            [FLIGHT_ROLLUP],
            derive=partial(apply_index, state=state),
        )

    def read(self) -> DataFrame:
        return self._hours.table.read().select(*FLIGHT_ROLLUP.columns, LABEL)

    def _writer(self, flights_df: DataFrame) -> DataStreamWriter:
        keyed_df = with_airport_hour(
            filter_flights(flights_df, self._targets, self.settings.carrier)
        )
        return keyed_df.select(*FLIGHT_ROLLUP.inputs).writeStream.foreachBatch(
            self._add
        )

    def _add(self, flights_df: DataFrame, batch_id: int) -> None:
        self._hours.add(batch_id, FLIGHT_ROLLUP.totals(flights_df))


class WeatherFlightJoinStream(StreamJob):
    """Maintains an inner join of the weather and flight streams, aggregated by airport-hour.

    Both sides are merged into one row per airport-hour, which is emitted once both have data.
    """

    _SIDES = (replace(WEATHER_ROLLUP, keys=AIRPORT_HOUR_KEY), FLIGHT_ROLLUP)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        targets_df: DataFrame,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder, settings)
        self._targets = targets_df
        self._hours = HourlyTotals(spark, f"{folder}/hours", self._SIDES)
        schema = self._paired(self._hours.table.read()).schema
        self._pairs = daily_table(spark, f"{folder}/pairs", schema)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _writer(self, raw_df: DataFrame, flights_df: DataFrame) -> DataStreamWriter:
        decoded_df = decode_observations(raw_df, self.settings.precip_cap_mm)
        keyed_dfs = (
            with_airport_code(with_report_hour(decoded_df), self.settings.code_rule),
            with_airport_hour(
                filter_flights(flights_df, self._targets, self.settings.carrier)
            ),
        )
        left_df, right_df = (
            df.select(*rollup.inputs, F.lit(side).alias("side"))
            for side, (df, rollup) in enumerate(zip(keyed_dfs, self._SIDES))
        )
        union_df = left_df.unionByName(right_df, allowMissingColumns=True)
        return union_df.writeStream.foreachBatch(self._add)

    def _add(self, union_df: DataFrame, batch_id: int) -> None:
        weather_rollup, flight_rollup = self._SIDES
        combined_rollup = Rollup(
            AIRPORT_HOUR_KEY, "n_rows", {**weather_rollup.means, **flight_rollup.means}
        )
        count_columns = {
            rollup.count: F.when(F.col("side") == side, F.col("n_rows"))
            for side, rollup in enumerate(self._SIDES)
        }
        totals_df = checkpoint(
            combined_rollup.totals(union_df, "side").withColumns(count_columns)
        )
        partitions = self._hours.table.partitions_of(totals_df)
        self._hours.add(batch_id, totals_df, partitions)
        self._pairs.replace(batch_id, self._paired(self._hours.table.read(partitions)))

    def _paired(self, hourly_df: DataFrame) -> DataFrame:
        columns = dict.fromkeys(
            name for rollup in self._SIDES for name in rollup.columns
        )
        return hourly_df.dropna(subset=[rollup.count for rollup in self._SIDES]).select(
            *columns
        )
