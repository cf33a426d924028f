"""End-to-end pipeline from station catalogue to model, with steps linked by persisted tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from groundstop.config import DEFAULTS, Settings
from groundstop.errors import MissingInputError
from groundstop.operators.training import training_set
from groundstop.plans import disruption, exports, flights, ingestion, training, weather
from groundstop.plans.inputs import JobInputs
from groundstop.session import output_folder, create_small_dataframe
from groundstop.sources import storage
from groundstop.sources.schemas import (
    CLEAN_WEATHER,
    DISRUPTION,
    FILTERED_FLIGHTS,
    PREDICTIONS,
    STATION_LIST,
)
from groundstop.sources.tables import parquet_path, read_table, write_table
from groundstop.sources.training_sets import (
    TRAINING_TABLE,
    read_training_set,
    write_training_set,
)
from groundstop.sources.weather_files import landing_folder

log = logging.getLogger(__name__)

_INGESTION_PLAN_TABLE = "ingestion_plan"
_EXPORT_STATS_TABLE = "export_figures"
_RESULT_TABLES = (FILTERED_FLIGHTS.name, DISRUPTION.name, PREDICTIONS.name)


@dataclass(frozen=True)
class Step:
    """A job with its output table and its required (`needs`) and optional (`may_use`) inputs."""

    name: str
    run: Callable[[SparkSession, str, str, Settings], DataFrame]
    output: str
    needs: tuple[str, ...] = ()
    may_use: tuple[str, ...] = ()
    is_optional: bool = False


def _run_plan_step(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings
) -> DataFrame:
    station_list = read_table(spark, out_dir, STATION_LIST)
    plan = ingestion.plan_ingestion(spark, data_dir, settings, station_list)
    return write_table(plan, out_dir, _INGESTION_PLAN_TABLE)


def _run_download_step(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings
) -> DataFrame:
    station_list = read_table(spark, out_dir, STATION_LIST)
    return ingestion.download_station_files(
        spark, data_dir, out_dir, settings, station_list
    )


def _run_clean_step(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings
) -> DataFrame:
    has_downloaded = (
        _read_completion_marker(spark, out_dir, ingestion.DOWNLOAD_LOG) is not None
    )
    landing_dir = landing_folder(out_dir) if has_downloaded else None
    return weather.clean_weather(spark, data_dir, out_dir, settings, landing_dir)


def _run_index_step(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings
) -> DataFrame:
    flights_df = read_table(spark, out_dir, FILTERED_FLIGHTS)
    return disruption.build_disruption(spark, data_dir, out_dir, settings, flights_df)


def _run_join_step(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings
) -> DataFrame:
    weather_df, index_df = (
        read_table(spark, out_dir, table) for table in (CLEAN_WEATHER, DISRUPTION)
    )
    labelled_df = JobInputs(spark, data_dir, settings).label(weather_df, index_df)
    data = training_set(labelled_df, settings.split_by, settings.train_fraction)
    return write_training_set(data, out_dir)


def _run_train_step(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings
) -> DataFrame:
    data = read_training_set(spark, out_dir)
    return training.train_and_score(spark, data_dir, out_dir, settings, data)


def _run_export_step(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings
) -> DataFrame:
    result_dfs = (
        spark.read.parquet(parquet_path(out_dir, table)) for table in _RESULT_TABLES
    )
    results = dict(zip(exports.HEADERS, result_dfs))
    stats_df = exports.export_results_csv(spark, data_dir, out_dir, settings, results)
    return write_table(stats_df, out_dir, _EXPORT_STATS_TABLE)


def _completion_marker_path(out_dir: str, table: str) -> str:
    return f"{parquet_path(out_dir, table)}/_finished.json"


def _read_completion_marker(
    spark: SparkSession, out_dir: str, table: str
) -> dict | None:
    return storage.read_json(spark, _completion_marker_path(out_dir, table))


STEPS = (
    Step("prepare_stations", ingestion.prepare_stations, STATION_LIST.name),
    Step("plan_ingestion", _run_plan_step, _INGESTION_PLAN_TABLE, (STATION_LIST.name,)),
    Step(
        "download",
        _run_download_step,
        ingestion.DOWNLOAD_LOG,
        (STATION_LIST.name,),
        is_optional=True,
    ),
    Step(
        "clean_weather",
        _run_clean_step,
        CLEAN_WEATHER.name,
        may_use=(ingestion.DOWNLOAD_LOG,),
    ),
    Step("filter_flights", flights.filter_flights, FILTERED_FLIGHTS.name),
    Step(
        "build_disruption", _run_index_step, DISRUPTION.name, (FILTERED_FLIGHTS.name,)
    ),
    Step(
        "training_table",
        _run_join_step,
        TRAINING_TABLE,
        (CLEAN_WEATHER.name, DISRUPTION.name),
    ),
    Step("train_and_score", _run_train_step, PREDICTIONS.name, (TRAINING_TABLE,)),
    Step(
        "export",
        _run_export_step,
        _EXPORT_STATS_TABLE,
        _RESULT_TABLES,
        is_optional=True,
    ),
)
ALL_STEP_NAMES = tuple(step.name for step in STEPS)
STEP_NAMES = tuple(step.name for step in STEPS if not step.is_optional)
PREPARATION_STEPS = STEP_NAMES[:5]


class Pipeline:
    """Runs pipeline steps and writes their tables to one output directory.

    Each step writes a completion marker to its table's directory. The marker is written last and
    is deleted when the table is overwritten, so incomplete output never has one.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir
        self.settings = settings

    def run(
        self, step_names: Sequence[str] = STEP_NAMES, resume: bool = False
    ) -> DataFrame:
        """Run the named steps in pipeline order and return each step's outcome and row count.

        With `resume`, a step is skipped if it completed with the same input directory and
        settings, its table's row count is unchanged, and none of its dependencies has run since.
        Optional steps have a null `step_no`.
        """
        if unknown := sorted(set(step_names) - set(ALL_STEP_NAMES)):
            raise ValueError(
                f"Unknown steps {unknown}; the steps are {list(ALL_STEP_NAMES)}."
            )
        step_numbers = {name: number for number, name in enumerate(STEP_NAMES, 1)}
        report = [
            (step_numbers.get(step.name), step.name, *self._run_step(step, resume))
            for step in STEPS
            if step.name in step_names
        ]
        schema = "step_no int, step_name string, outcome string, n_rows bigint"
        return create_small_dataframe(self.spark, report, schema)

    def _run_step(self, step: Step, resume: bool) -> tuple[str, int]:
        lineage = {
            "data_dir": self.data_dir,
            "settings": repr(self.settings),
            "tables": {
                name: self._version(name, step) for name in (*step.needs, *step.may_use)
            },
        }
        marker = _read_completion_marker(self.spark, self.out_dir, step.output)
        if resume and marker and marker["built_from"] == lineage:
            if self._count_stored(step.output) == marker["n_rows"]:
                log.info("Skipping %s, which has finished before.", step.name)
                return "skipped", marker["n_rows"]
            log.warning("The table of %s is no longer as that step left it.", step.name)

        log.info("Running %s.", step.name)
        n_rows = step.run(
            self.spark, self.data_dir, self.out_dir, self.settings
        ).count()
        marker = {"version": uuid.uuid4().hex, "n_rows": n_rows, "built_from": lineage}
        storage.write_json(
            self.spark, _completion_marker_path(self.out_dir, step.output), marker
        )
        return "ran", n_rows

    def _count_stored(self, table: str) -> int:
        # An empty schema reads only the Parquet footers and gives 0 for a table with no files.
        reader = self.spark.read.schema(StructType())
        return reader.parquet(parquet_path(self.out_dir, table)).count()

    def _version(self, table: str, consumer: Step) -> str | None:
        marker = _read_completion_marker(self.spark, self.out_dir, table)
        if marker is None and table in consumer.needs:
            producer = next(step.name for step in STEPS if step.output == table)
            raise MissingInputError(
                f"{consumer.name} needs the table '{table}' in {self.out_dir}; run {producer} first."
            )
        return marker and marker["version"]


def run_all_steps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    steps: Sequence[str] = STEP_NAMES,
) -> DataFrame:
    """Run every step from station catalogue to model and predictions, overwriting old outputs."""
    pipeline = Pipeline(spark, data_dir, output_folder(spark, out_dir), settings)
    return pipeline.run(steps).drop("outcome")


def resume_steps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: Settings = DEFAULTS,
    steps: Sequence[str] = PREPARATION_STEPS,
) -> DataFrame:
    """Resume a pipeline run, skipping completed steps and rerunning the interrupted one."""
    return Pipeline(spark, data_dir, out_dir, settings).run(steps, resume=True)
