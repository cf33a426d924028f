"""Jobs that compute the disruption index from delays, cancellations and diversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundstop.columns import AIRPORT_HOUR_KEY, LABEL, Z_SCORES
from groundstop.config import DEFAULTS, Settings
from groundstop.models.index_state import load_index, save_index
from groundstop.operators import flights, index, sketches
from groundstop.plans.inputs import JobInputs
from groundstop.session import checkpoint, output_folder
from groundstop.sources.schemas import DISRUPTION
from groundstop.sources.tables import write_table


def _fit_and_standardize(inputs: JobInputs) -> DataFrame:
    metrics = checkpoint(inputs.flight_metrics())
    return index.standardize(metrics, index.fit_index(metrics))


def build_disruption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    filtered: DataFrame | None = None,
) -> DataFrame:
    """Aggregate flights by airport-hour and write the disruption index and its fitted state.

    Pass the saved output of `filter_flights` as `filtered` to skip reading from `data_dir`.
    """
    if filtered is None:
        filtered = JobInputs(spark, data_dir, settings).filtered_flights()
    metrics = checkpoint(flights.hourly_flight_metrics(filtered).drop("n_flights"))
    output_path = output_folder(spark, out_dir)
    state = index.fit_index(metrics)
    save_index(spark, output_path, state)
    return write_table(index.apply_index(metrics, state), output_path, DISRUPTION.name)


def standardize_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert the three hourly flight metrics to z-scores over all airport-hours."""
    scores = _fit_and_standardize(JobInputs(spark, data_dir, settings))
    return scores.select(
        *AIRPORT_HOUR_KEY, index.is_complete().alias("is_complete"), *Z_SCORES
    )


def index_loadings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each metric's mean, standard deviation and loading, and the explained variance."""
    metrics = JobInputs(spark, data_dir, settings).flight_metrics()
    return index.describe_index(spark, index.fit_index(metrics))


def extend_index_frozen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the index on the base period and apply it unchanged, so that values stay comparable."""
    index_dir = f"{output_folder(spark, out_dir)}/frozen_index"
    metrics = checkpoint(JobInputs(spark, data_dir, settings).flight_metrics())
    in_fit = index.in_base_period(settings.index_base_end)
    save_index(spark, index_dir, index.fit_index(metrics.filter(in_fit)))
    indexed_df = index.apply_index(metrics, load_index(spark, index_dir))
    return indexed_df.select(*AIRPORT_HOUR_KEY, in_fit.alias("in_fit"), LABEL)


def index_per_carrier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a separate disruption index for every carrier, from one scan of the flights."""
    inputs = JobInputs(spark, data_dir, settings)
    carrier_col = "op_unique_carrier"
    filtered = flights.filter_flights(
        inputs.raw_flights(), inputs.targets, carrier=None
    )
    metrics = checkpoint(flights.hourly_flight_metrics(filtered, carrier_col))
    indexed_df = index.index_per_group(metrics, carrier_col)
    return indexed_df.select(carrier_col, *AIRPORT_HOUR_KEY, "n_flights", LABEL)


def index_with_imputed_delay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing metrics from the index to avoid understating fully cancelled hours."""
    imputed_df = index.imputed_index(
        _fit_and_standardize(JobInputs(spark, data_dir, settings))
    )
    return imputed_df.select(*AIRPORT_HOUR_KEY, "n_imputed", LABEL)


def approx_index_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate index quantiles to validate or recalibrate the bounds of the 0-100 score."""
    return sketches.index_bounds(
        JobInputs(spark, data_dir, settings).disruption(), settings.scale
    )
