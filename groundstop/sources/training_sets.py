"""Read and write the training table, with its ordered model inputs in a JSON sidecar file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundstop.errors import MissingInputError
from groundstop.operators.training import ModelInputs, TrainingSet
from groundstop.sources import storage
from groundstop.sources.tables import parquet_path, write_table

TRAINING_TABLE = "training_table"


def _inputs_path(folder: str) -> str:
    return f"{parquet_path(folder, TRAINING_TABLE)}/_model_inputs.json"


def write_training_set(training_set: TrainingSet, folder: str) -> DataFrame:
    """Overwrite the training table and return a DataFrame that reads it back."""
    stored_df = write_table(training_set.rows, folder, TRAINING_TABLE)
    inputs = training_set.inputs
    metadata = {
        "features": inputs.features,
        "airports": inputs.airports,
        "names": inputs.names,
    }
    storage.write_json(stored_df.sparkSession, _inputs_path(folder), metadata)
    return stored_df


def read_training_set(spark: SparkSession, folder: str) -> TrainingSet:
    metadata = storage.read_json(spark, _inputs_path(folder))
    if metadata is None:
        raise MissingInputError(f"There is no training table in {folder}.")
    df = spark.read.parquet(parquet_path(folder, TRAINING_TABLE))
    return TrainingSet(df, ModelInputs(metadata["features"], metadata["airports"]))
