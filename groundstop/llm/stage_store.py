"""Checkpoint pipeline stage outputs so that an interrupted run can resume."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.llm.corpus import releasing_shuffles
from groundstop.session import temporary_stages
from groundstop.sources import storage

log = logging.getLogger(__name__)

_FILE_METADATA_FIELDS = ("file_path", "file_size", "file_modification_time")


class StageStore:
    """Writes each stage's output to a new folder under `folder`, then records it in a manifest.

    The manifest `<stage>.json` also stores the row count and the source: a fingerprint of the
    `inputs` files, or the previous stage's table. A stage is skipped if its source is unchanged and
    its output is complete. The caller is responsible for deleting stale tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, inputs: Sequence[DataFrame]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._source = _fingerprint_tables(inputs)

    def result(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the next stage's output, building it first if there is no valid checkpoint."""
        manifest_path = f"{self._folder}/{name}.json"
        manifest = storage.read_json(self._spark, manifest_path)
        if self._is_current(manifest):
            log.info("%s: finished before, with %d rows.", name, manifest["n_rows"])
        else:
            table = f"{name}-{uuid.uuid4().hex}"
            with temporary_stages(self._spark), releasing_shuffles(self._spark):
                build().write.parquet(f"{self._folder}/{table}")
            manifest = {
                "source": self._source,
                "table": table,
                "n_rows": self._read(table).count(),
            }
            storage.write_json(self._spark, manifest_path, manifest)
            log.info("%s: wrote %d rows to %s.", name, manifest["n_rows"], table)
        self._source = manifest["table"]
        return self._read(manifest["table"])

    def _is_current(self, manifest: dict | None) -> bool:
        return (
            manifest is not None
            and manifest["source"] == self._source
            and storage.exists(
                self._spark, f"{self._folder}/{manifest['table']}/_SUCCESS"
            )
            and self._read(manifest["table"], "doc_id long").count()
            == manifest["n_rows"]
        )

    def _read(self, table: str, schema: str | None = None) -> DataFrame:
        return self._spark.read.load(f"{self._folder}/{table}", "parquet", schema)


def _fingerprint_tables(tables: Sequence[DataFrame]) -> str:
    """Return a fingerprint that changes when a file with rows is added, rewritten or deleted."""
    file_hash = F.xxhash64(
        *(f"_metadata.{field}" for field in _FILE_METADATA_FIELDS)
    ).alias("file")
    files = reduce(
        DataFrame.union, (table.select(file_hash) for table in tables)
    ).distinct()
    n_files, digest = files.agg(F.count("*"), F.bit_xor("file")).first()
    return f"{n_files} files, digest {digest}"
