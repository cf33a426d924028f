"""Write incoming raw files to the landing folder.

Writes run on executors and are idempotent. A file gets its final name only once fully written
and is never overwritten, so failed tasks and interrupted runs are safe to retry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from groundstop.session import broadcast_if_small, checkpoint
from groundstop.sources import storage
from groundstop.sources.folders import Folder, repartition_files


def prepare_landing_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return its fully qualified path for use on executors."""
    storage.make_folder(spark, folder)
    return storage.qualify_path(spark, folder)


def _check_existing_files(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    folder = Folder(uri)
    for batch in batches:
        names = batch["file_name"].to_pylist()
        outcomes = ["skipped" if folder.has(name) else "landed" for name in names]
        yield batch.append_column("outcome", pa.array(outcomes, pa.string()))


def _write_files(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    folder = Folder(uri)
    for batch in batches:
        for name, content in zip(*batch.columns):
            folder.add(name.as_py(), content.as_py())
        yield batch.select(["file_name"])


def land_files(files: DataFrame, folder: str) -> DataFrame:
    """Write files not yet in the folder and return each `outcome`: 'landed' or 'skipped'."""
    uri = prepare_landing_folder(files.sparkSession, folder)
    check_existing = partial(_check_existing_files, uri=uri)
    write_files = partial(_write_files, uri=uri)
    names = files.select("file_name")
    contents = files.select("file_name", "file_bytes")
    # Checkpoint outcomes before writing, or a retried task would report its own files as skipped.
    outcomes = checkpoint(
        names.mapInArrow(check_existing, "file_name string, outcome string")
    )
    new_files = broadcast_if_small(outcomes.filter("outcome = 'landed'"))
    to_write = contents.join(new_files, "file_name", "left_semi")
    repartition_files(to_write).mapInArrow(write_files, "file_name string").count()
    return outcomes


def _checksum_batches(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    folder = Folder(uri)
    for batch in batches:
        sizes, digests = [], []
        for content in map(folder.read, batch["file_name"].to_pylist()):
            sizes.append(len(content))
            digests.append(hashlib.sha256(content).hexdigest())
        with_sizes = batch.append_column("size_bytes", pa.array(sizes, pa.int64()))
        yield with_sizes.append_column("sha256", pa.array(digests, pa.string()))


def add_file_checksums(files: DataFrame, folder: str) -> DataFrame:
    """Add `size_bytes` and `sha256` columns by reading each `file_name` from the folder."""
    checksum_partition = partial(
        _checksum_batches, uri=storage.qualify_path(files.sparkSession, folder)
    )
    checksum_schema = StructType.fromDDL("size_bytes bigint, sha256 string")
    return files.mapInArrow(
        checksum_partition, StructType([*files.schema, *checksum_schema])
    )
