"""Spark session setup, shared storage, and helpers that materialize DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groundstop.errors import GroundstopError, SizeLimitError
from groundstop.sources import storage

T = TypeVar("T")

MAX_BROADCAST_ROWS = 500_000
MAX_CONCURRENT_ACTIONS = 4

_SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Preserve parallelism for small shuffles: hourly rows compress well but are costly to window.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_stage_folders: list[str] = []


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs, which also run on any session or time zone."""
    builder = SparkSession.builder.appName("groundstop")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_OPTIONS, **(options or {})}).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not sc.master.startswith("local"):
            raise GroundstopError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="groundstop-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder. It is deleted on exit, so results must not depend on it."""
    folder = new_folder(spark, "scratch")
    file_system, path = storage.resolve_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, defaulting to a new path under the shared folder."""
    return out_dir or new_folder(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize an aggregated DataFrame as a reliable checkpoint that survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, staging_id: uuid.UUID | None = None) -> DataFrame:
    """Materialize row-level data as Parquet, allowing column pruning and predicate pushdown.

    Calls with the same `staging_id` overwrite one folder, so long-running streams do not
    accumulate staging folders. Use `checkpoint` for aggregated data.
    """
    parent = _stage_folders[-1] if _stage_folders else shared_folder(df.sparkSession)
    folder = f"{parent}/stage-{(staging_id or uuid.uuid4()).hex}"
    df.write.parquet(folder, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete data staged by any thread during the block. Write results before exiting."""
    with scratch_folder(spark) as folder:
        _stage_folders.append(folder)
        try:
            yield
        finally:
            _stage_folders.remove(folder)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a summary table to the driver, raising `SizeLimitError` above `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(f"There are more than {limit:,} {description}.")
    return rows


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `limit` rows.

    This triggers a count, so checkpoint expensive inputs first. Larger inputs use a shuffle
    join, where adaptive query execution handles skewed keys.
    """
    # A checkpoint shares expression IDs with its source, which can break a join between the two.
    realiased = df.toDF(*df.columns)
    return F.broadcast(realiased) if realiased.count() <= limit else realiased


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    shared_folder(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
