"""Jobs that backfill a stream from the stored tables and return its output.

To process live data instead, start the same `StreamJob` on any streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundstop.config import DEFAULTS, Settings
from groundstop.models.index_state import has_index, load_index, save_index
from groundstop.operators import index
from groundstop.plans.inputs import JobInputs
from groundstop.session import output_folder
from groundstop.sources import storage
from groundstop.sources.schemas import FLIGHTS, OBSERVATIONS, SCENARIOS, WEATHER_FILES
from groundstop.streaming.airports import LatestConditionsStream, NowcastStream
from groundstop.streaming.appends import ScenarioStream, WeatherFileStream
from groundstop.streaming.closed_hours import ClosedHoursStream
from groundstop.streaming.hourly import (
    DisruptionIndexStream,
    HourlyWeatherStream,
    WeatherFlightJoinStream,
)
from groundstop.streaming.replay import replay


def _stream_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{output_folder(spark, out_dir)}/streams/{name}"


def stream_weather_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append reports exactly once from each new file in the landing directory or files table."""
    job = WeatherFileStream(
        spark, _stream_folder(spark, out_dir, "weather_files"), settings
    )
    if storage.exists(spark, landing_dir := f"{data_dir}/{WEATHER_FILES.name}"):
        job.watch(landing_dir).awaitTermination()
    else:
        replay(job, JobInputs(spark, data_dir).weather_files())
    return job.read()


def stream_hourly_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update hourly weather means, with no cutoff for late-arriving reports."""
    job = HourlyWeatherStream(
        spark, _stream_folder(spark, out_dir, "hourly_weather"), settings
    )
    replay(job, JobInputs(spark, data_dir).table(OBSERVATIONS))
    return job.read()


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Emit each hourly weather window once, after three hours, and quarantine late reports."""
    job = ClosedHoursStream(
        spark, _stream_folder(spark, out_dir, "closed_hours"), settings
    )
    replay(job, JobInputs(spark, data_dir).table(OBSERVATIONS))
    job.finish()
    return job.read()


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each measure's latest non-null value per airport, handling out-of-order reports."""
    job = LatestConditionsStream(
        spark, _stream_folder(spark, out_dir, "latest_conditions")
    )
    replay(job, JobInputs(spark, data_dir).table(OBSERVATIONS))
    return job.read()


def stream_disruption_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update hourly flight metrics and their index, using pre-fitted parameters."""
    inputs = JobInputs(spark, data_dir, settings)
    stream_dir = _stream_folder(spark, out_dir, "disruption")
    if not has_index(spark, stream_dir):
        base_period_df = inputs.flight_metrics().filter(
            index.in_base_period(settings.index_base_end)
        )
        save_index(spark, stream_dir, index.fit_index(base_period_df))
    job = DisruptionIndexStream(
        spark, stream_dir, inputs.targets, load_index(spark, stream_dir), settings
    )
    replay(job, inputs.table(FLIGHTS))
    return job.read()


def stream_weather_flight_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join the weather and flight streams on airport and hour, allowing any lag between them."""
    inputs = JobInputs(spark, data_dir, settings)
    stream_dir = _stream_folder(spark, out_dir, "join")
    job = WeatherFlightJoinStream(spark, stream_dir, inputs.targets, settings)
    replay(job, inputs.table(OBSERVATIONS), inputs.table(FLIGHTS))
    return job.read()


def stream_airport_nowcast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a live disruption score per airport from its latest hours of streamed weather."""
    inputs = JobInputs(spark, data_dir, settings)
    stream_dir = _stream_folder(spark, out_dir, "nowcast")
    job = NowcastStream(spark, stream_dir, inputs.saved_model(), inputs.settings)
    replay(job, inputs.table(OBSERVATIONS))
    return job.read()


def stream_score_scenarios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score a stream of what-if scenarios, writing each result exactly once."""
    inputs = JobInputs(spark, data_dir, settings)
    stream_dir = _stream_folder(spark, out_dir, "scenarios")
    job = ScenarioStream(spark, stream_dir, inputs.saved_model(), inputs.settings)
    replay(job, inputs.table(SCENARIOS))
    return job.read()
