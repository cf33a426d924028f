"""Merge late-arriving files into a persisted hourly table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.incremental.hourly import HourlyTotals
from groundstop.operators.rollup import Rollup
from groundstop.sources import storage
from groundstop.sources.delimited import ScanResult
from groundstop.sources.folders import filter_new_files
from groundstop.sources.tables import parquet_path, write_table

_BASE = "base"


class LateFileTable:
    """An hourly table that ingests each file exactly once, deduplicating by file name.

    Each merge first writes a numbered delivery to a write-ahead log: the names, validation results
    and hourly totals of the new files. The table is updated only afterwards, so an interrupted
    merge can be recovered from the log.

    Args:
        scan: Parses files into records and per-file validation results.
        to_rows: Converts those records into the timestamped rows that the rollup averages.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        rollup: Rollup,
        scan: Callable[[DataFrame], ScanResult],
        to_rows: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = table_dir
        self._rollup = rollup
        self._scan, self._to_rows = scan, to_rows
        self._hours = HourlyTotals(spark, table_dir, [rollup], extras={"n_late": F.sum})

    def start_from(self, records: DataFrame) -> None:
        """Load the initial hourly totals from on-time records, unless already loaded."""
        totals = self._rollup.totals(self._to_rows(records))
        self._hours.add(_BASE, totals.withColumn("n_late", F.lit(0)))

    def merge(self, files: DataFrame) -> None:
        """Merge new files, skipping file names that have already been ingested."""
        delivery_ids = self._recorded_deliveries()
        if delivery_ids:
            self._apply(delivery_ids[-1])
            manifest_paths = [
                parquet_path(self._delivery(delivery_id), "files")
                for delivery_id in delivery_ids
            ]
            files = filter_new_files(files, self._spark.read.parquet(*manifest_paths))
        if not files.isEmpty():
            self._record(len(delivery_ids), files)
            self._apply(len(delivery_ids))

    def read(self) -> DataFrame:
        """Read the hourly rows with their merge `outcome`: kept, updated or inserted."""
        outcome = (
            F.when(F.col("n_late") == 0, "kept")
            .when(F.col("n_late") < F.col(self._rollup.count), "updated")
            .otherwise("inserted")
        )
        return self._hours.table.read().select(
            *self._rollup.columns, outcome.alias("outcome")
        )

    def _delivery(self, delivery_id: int) -> str:
        return f"{self._folder}/deliveries/{delivery_id}"

    def _seal(self, delivery_id: int) -> str:
        return f"{self._delivery(delivery_id)}/recorded.json"

    def _recorded_deliveries(self) -> range:
        return range(
            next(n for n in count() if not storage.exists(self._spark, self._seal(n)))
        )

    def _record(self, delivery_id: int, files: DataFrame) -> None:
        scan_result = self._scan(files)
        delivery_dir = self._delivery(delivery_id)
        write_table(
            self._rollup.totals(self._to_rows(scan_result.records)),
            delivery_dir,
            "totals",
        )
        write_table(scan_result.verdicts, delivery_dir, "files")
        storage.write_json(
            self._spark, self._seal(delivery_id), {"delivery": delivery_id}
        )

    def _apply(self, delivery_id: int) -> None:
        if not self._hours.table.has(delivery_id):
            totals = self._spark.read.parquet(
                parquet_path(self._delivery(delivery_id), "totals")
            )
            self._hours.add(
                delivery_id, totals.withColumn("n_late", F.col(self._rollup.count))
            )
