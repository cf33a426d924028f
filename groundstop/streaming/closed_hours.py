"""Hourly weather aggregates that are published once, after a fixed delay, and never updated."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from groundstop.errors import GroundstopError
from groundstop.functions.times import hours, time_literal
from groundstop.operators.decode import decode_observations
from groundstop.operators.weather import WEATHER_ROLLUP, filter_timestamped_reports
from groundstop.sources import storage
from groundstop.streaming.base import StreamJob

WAIT_HOURS = 3


def _hour_close_time() -> Column:
    return F.col("hour_ts") + hours(WAIT_HOURS)


class ClosedHoursStream(StreamJob):
    """Publishes an airport-hour when `WAIT_HOURS` have passed since its start.

    The watermark is the latest `received_at`. An event-time watermark would let one report with
    a bad timestamp close hours prematurely. The totals of the open hours alternate between two
    folders, so that a retried batch can still read the previous batch's state.
    """

    def read(self) -> DataFrame:
        return self._appended("hours")

    def late_reports(self) -> DataFrame:
        """Return the decoded reports that arrived after their hour closed."""
        return self._appended("late_reports")

    def require_open(self) -> None:
        if storage.exists(self.spark, self._end_marker):
            raise GroundstopError(f"The stream in {self.folder} has been finished.")

    def finish(self) -> None:
        """Close the stream permanently and publish the remaining open hours."""
        storage.write_json(self.spark, self._end_marker, {})
        batch_ids = [
            progress["batch"] for slot in (0, 1) if (progress := self._progress(slot))
        ]
        if batch_ids:
            self._publish("end", self._still_open(max(batch_ids)))

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        decoded_df = decode_observations(
            raw_df, self.settings.precip_cap_mm, keep=("received_at",)
        )
        return filter_timestamped_reports(decoded_df).writeStream.foreachBatch(
            self._process
        )

    def _process(self, reports_df: DataFrame, batch_id: int) -> None:
        self.require_open()
        try:
            self._advance(reports_df.persist(), batch_id)
        finally:
            reports_df.unpersist()

    def _advance(self, reports_df: DataFrame, batch_id: int) -> None:
        prev_watermark = self._clock(batch_id - 1) if batch_id else datetime.min
        (max_received_at,) = reports_df.agg(F.max("received_at")).first()
        watermark = max(prev_watermark, max_received_at or prev_watermark)

        # An out-of-order report is also late if an earlier batch has already closed its hour.
        is_on_time = (
            F.greatest("received_at", time_literal(prev_watermark)) < _hour_close_time()
        )
        self._append("late_reports", batch_id, reports_df.filter(~is_on_time))

        totals_df = WEATHER_ROLLUP.totals(reports_df.filter(is_on_time))
        if batch_id:
            totals_df = WEATHER_ROLLUP.combine(
                totals_df.unionByName(self._still_open(batch_id - 1))
            )
        totals_df.write.parquet(self._slot(batch_id), mode="overwrite")
        stored_df = self.spark.read.schema(totals_df.schema).parquet(
            self._slot(batch_id)
        )
        self._publish(
            batch_id, stored_df.filter(_hour_close_time() <= time_literal(watermark))
        )
        progress = {"batch": batch_id, "clock": watermark.isoformat()}
        storage.write_json(
            self.spark, f"{self._slot(batch_id)}/_progress.json", progress
        )

    def _publish(self, batch_id: str | int, totals_df: DataFrame) -> None:
        means_df = totals_df.withColumns(WEATHER_ROLLUP.means_of_totals())
        self._append("hours", batch_id, means_df.select(*WEATHER_ROLLUP.columns))

    @property
    def _end_marker(self) -> str:
        return f"{self.folder}/finished.json"

    def _slot(self, batch_id: int) -> str:
        return f"{self.folder}/open_hours/{batch_id % 2}"

    def _progress(self, batch_id: int) -> dict | None:
        return storage.read_json(self.spark, f"{self._slot(batch_id)}/_progress.json")

    def _clock(self, batch_id: int) -> datetime:
        return datetime.fromisoformat(self._progress(batch_id)["clock"])

    def _still_open(self, batch_id: int) -> DataFrame:
        totals_df = self.spark.read.parquet(self._slot(batch_id))
        return totals_df.filter(
            _hour_close_time() > time_literal(self._clock(batch_id))
        )
