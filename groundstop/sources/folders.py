"""Read folders of raw files as DataFrames with one row per file."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC
from fnmatch import fnmatchcase
from itertools import batched
from math import inf

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from groundstop.session import broadcast_if_small, checkpoint
from groundstop.sources import storage
from groundstop.sources.schemas import TableSpec
from groundstop.sources.tables import read_table

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "received_at": pa.timestamp("us")}
)
_LISTING_BATCH_SIZE = 10_000


class Folder:
    """Executor-side access to a flat folder, given a URI from `storage.qualify_path`."""

    def __init__(self, uri: str):
        if uri.startswith("file:"):
            self._files = fs.LocalFileSystem()
            self._root = uri.removeprefix("file:")
        else:
            self._files, self._root = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", uri)
            )

    def listing(self) -> list[fs.FileInfo]:
        """List non-hidden files, or return an empty list if the folder does not exist."""
        entries = self._files.get_file_info(
            fs.FileSelector(self._root, allow_not_found=True)
        )
        return [
            e for e in entries if e.is_file and not e.base_name.startswith((".", "_"))
        ]

    def has(self, name: str) -> bool:
        return self._files.get_file_info(self._path(name)).is_file

    def read(self, name: str) -> bytes:
        with self._files.open_input_stream(
            self._path(name), compression=None
        ) as stream:
            return stream.read()

    def add(self, name: str, content: bytes) -> None:
        """Write to a hidden temporary file, then rename it. Skip if the target already exists."""
        if self.has(name):
            return
        temp_path = self._path(f".{uuid.uuid4().hex}.part")
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._files.move(temp_path, self._path(name))

    def _path(self, name: str) -> str:
        if "/" in name:
            raise ValueError(f"{name!r} is not a plain file name.")
        return f"{self._root}/{name}"


def name_matches(pattern: str) -> Column:
    """Match `file_name` against a case-sensitive pattern with `*` as the only wildcard."""
    like_pattern = re.sub(r"([\\%_])", r"\\\1", pattern).replace("*", "%")
    return F.col("file_name").like(like_pattern)


def filter_new_files(files: DataFrame, known_files: DataFrame) -> DataFrame:
    """Return files not in `known_files`. The anti join uses only `file_name`, not the content."""
    new_names = files.select("file_name").join(
        known_files.select("file_name"), "file_name", "left_anti"
    )
    return files.join(
        broadcast_if_small(checkpoint(new_names)), "file_name", "left_semi"
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition across all cores if there are fewer underlying input files than cores."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(parallelism, "file_name")
        if 0 < len(files.inputFiles()) < parallelism
        else files
    )


def list_files(
    spark: SparkSession, folder: str, pattern: str = "*", max_bytes: float = inf
) -> DataFrame:
    """Return a snapshot of file names and arrival times without reading file contents.

    Listing a flat folder cannot be parallelized, so it runs in one task and is checkpointed.
    """
    uri = storage.qualify_path(spark, folder)

    def list_matching_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (entry.base_name, entry.mtime.astimezone(UTC).replace(tzinfo=None))
            for entry in Folder(uri).listing()
            if entry.size <= max_bytes and fnmatchcase(entry.base_name, pattern)
        )
        for batch in batched(rows, _LISTING_BATCH_SIZE):
            yield pa.record_batch(list(zip(*batch)), schema=_LISTING_SCHEMA)

    schema = from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)
    return checkpoint(spark.range(0, 1, 1, 1).mapInArrow(list_matching_files, schema))


def list_empty_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List zero-byte files, which Spark's file sources skip."""
    return list_files(spark, folder, pattern, max_bytes=0).withColumn(
        "file_bytes", F.lit(b"")
    )


def _to_raw_files(binary_files: DataFrame) -> DataFrame:
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    return binary_files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("received_at"),
        F.col("content").alias("file_bytes"),
    )


def read_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the `file_name`, `received_at` and `file_bytes` of each matching file."""
    binary_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return _to_raw_files(binary_files).unionByName(
        list_empty_files(spark, folder, pattern)
    )


def read_folder_stream(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Stream matching non-empty files with the same schema as `read_folder`."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _to_raw_files(reader.option("pathGlobFilter", pattern).load(folder))


def read_raw_files(
    spark: SparkSession, data_dir: str, table: TableSpec, pattern: str
) -> DataFrame:
    """Read matching raw files from a folder named after the table, falling back to the table."""
    folder = f"{data_dir}/{table.name}"
    if storage.exists(spark, folder):
        return read_folder(spark, folder, pattern)
    return read_table(spark, data_dir, table).where(name_matches(pattern))
