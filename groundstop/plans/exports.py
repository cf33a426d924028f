"""Jobs that export results as CSV for downstream tools."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from groundstop.columns import METRICS
from groundstop.config import DEFAULTS, Settings
from groundstop.operators.flights import REPORTED_COLUMNS
from groundstop.operators.training import training_set
from groundstop.plans.disruption import build_disruption
from groundstop.plans.flights import filter_flights
from groundstop.plans.inputs import JobInputs
from groundstop.plans.scoring import saved_model_predictions
from groundstop.session import run_concurrently, output_folder
from groundstop.sources.schemas import build_schema
from groundstop.sources.tables import csv_path, read_csv, write_csv

# CSV header per export. `timestamp` maps to `hour_ts`; the other names differ only in case.
HEADERS = {
    "flights": tuple(name.upper() for name in REPORTED_COLUMNS),
    "disruption": ("airport_code", "timestamp", *METRICS, "Disruption_Index"),
    "predictions": ("timestamp", "airport_code", "Raw_Prediction", "Final_Score_0_100"),
}


def export_results_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    results: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Export filtered flights, the index and predictions as CSV, and return column statistics.

    Files are written to `<out_dir>/exports` and read back for profiling. Pass `results` to export
    existing tables keyed by export name, such as the predictions of a training run, instead of
    building them with the saved model.
    """
    folder = f"{output_folder(spark, out_dir)}/exports"
    results = results or _build_results(JobInputs(spark, data_dir, settings))
    tasks = [
        partial(_export_and_profile, df, folder, name) for name, df in results.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, tasks))


def _build_results(inputs: JobInputs) -> dict[str, DataFrame]:
    settings = inputs.settings
    job_args = (inputs.spark, inputs.data_dir, None, settings)
    flights = filter_flights(*job_args)
    weather, index = inputs.both_sides(
        inputs.cleaned_weather, partial(build_disruption, *job_args, flights)
    )
    dataset = training_set(
        inputs.label(weather, index), settings.split_by, settings.train_fraction
    )
    return dict(
        zip(HEADERS, (flights, index, saved_model_predictions(*job_args, dataset)))
    )


def _export_and_profile(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a CSV export, then read it back and compute column statistics in a single pass."""
    header = HEADERS[name]
    path = csv_path(folder, name)
    export_df = rows.withColumnRenamed("hour_ts", "timestamp").select(
        *map(str.lower, header)
    )
    write_csv(export_df.toDF(*header), path)
    csv_df = read_csv(
        rows.sparkSession, path, build_schema(dict.fromkeys(header, "string")), True
    )

    column_stats = []
    for position, (column, field) in enumerate(zip(header, export_df.schema), 1):
        value = F.nullif(column, F.lit(""))
        is_numeric = F.lit(isinstance(field.dataType, NumericType))
        column_stats.append(
            F.struct(
                F.lit(name).alias("export_name"),
                F.lit(column).alias("column_name"),
                F.lit(position).alias("column_pos"),
                F.count("*").alias("n_rows"),
                F.count_if(value.isNull()).alias("n_empty"),
                F.when(~is_numeric, F.min(value)).alias("min_text"),
                F.when(~is_numeric, F.max(value)).alias("max_text"),
                F.when(is_numeric, F.sum(F.abs(value.try_cast("double")))).alias(
                    "abs_sum"
                ),
            )
        )
    return csv_df.agg(F.array(*column_stats).alias("figures")).select(
        F.inline("figures")
    )
