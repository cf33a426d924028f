"""Jobs that report on a stored predictions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundstop.config import DEFAULTS, Settings
from groundstop.operators import history
from groundstop.plans.inputs import JobInputs


def history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean stored score by airport (ranked) and by hour of day."""
    return history.history_report(JobInputs(spark, data_dir).history())


def history_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airports in the stored predictions in sorted order, with their time ranges."""
    return history.summarize_airports(JobInputs(spark, data_dir).history())


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 stored predictions in file order."""
    return history.preview(JobInputs(spark, data_dir).history(with_line_no=True))


def severity_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map stored predictions to the what-if score scale and severity bands for comparison."""
    predictions = JobInputs(spark, data_dir).history(with_line_no=True)
    return history.severity_bands(predictions, settings.scale)


def airport_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's mean stored score by hour of day, and rank the hours by risk."""
    return history.airport_hour_profile(JobInputs(spark, data_dir).history())
