"""Persist the fitted disruption index state so that new data can use the same scale."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import SparkSession

from groundstop.errors import MissingInputError
from groundstop.operators.index import IndexState
from groundstop.sources import storage


def _path(folder: str) -> str:
    return f"{folder}/index_state.json"


def has_index(spark: SparkSession, folder: str) -> bool:
    return storage.read_json(spark, _path(folder)) is not None


def save_index(spark: SparkSession, folder: str, state: IndexState) -> None:
    storage.write_json(spark, _path(folder), asdict(state))


def load_index(spark: SparkSession, folder: str) -> IndexState:
    state_dict = storage.read_json(spark, _path(folder))
    if state_dict is None:
        raise MissingInputError(f"There is no saved index state in {folder}.")
    return IndexState(**state_dict)
