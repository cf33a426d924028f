"""Helpers for marker files and small JSON documents, using Spark's Hadoop FileSystem API."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def has_files(spark: SparkSession, folder: str) -> bool:
    fs, hadoop_path = resolve_path(spark, folder)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder. Intended for small metadata folders only."""
    fs, hadoop_path = resolve_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every executor."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = resolve_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, resolve_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}.")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON document, or return None if it is missing or invalid (e.g. a partial write)."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
