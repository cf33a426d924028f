"""Incremental storage for filtered flights, partitioned by scheduled month."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from groundstop.incremental.table import PartitionedTable
from groundstop.operators.flights import flight_month
from groundstop.session import broadcast_if_small, checkpoint
from groundstop.sources.schemas import FILTERED_FLIGHTS, build_schema

# Flight rows compress so well that shuffle size is a poor estimate of the memory needed to sort.
TASK_FLIGHTS = 500_000


class MonthlyFlights:
    """A flight table partitioned by month that supports replacing rows by source archive."""

    def __init__(
        self, spark: SparkSession, table_dir: str, task_rows: int = TASK_FLIGHTS
    ):
        schema = build_schema(FILTERED_FLIGHTS.types)
        self._table = PartitionedTable(
            spark, table_dir, schema, "flight_month", flight_month(), task_rows
        )

    def start_from(self, filtered_flights: DataFrame) -> None:
        """Run the initial load, unless it has already been applied."""
        self._table.replace("base", filtered_flights)

    def reload(self, filtered_flights: DataFrame, archives: DataFrame) -> None:
        """Replace the stored flights for each `source_file` listed in `archives`.

        Only partitions with existing or incoming rows from those archives are rewritten.
        """
        table = self._table
        source_files = broadcast_if_small(
            checkpoint(archives.select("source_file").distinct())
        )
        incoming = filtered_flights.join(source_files, "source_file", "left_semi")
        new_months = set(table.partitions_of(incoming))
        old_months = set(
            table.partitions_of(
                table.scan().join(source_files, "source_file", "left_semi")
            )
        )

        def read_unaffected_rows(months: set[str]) -> DataFrame:
            return table.read(months).join(source_files, "source_file", "left_anti")

        months_to_drop = old_months - new_months
        if months_to_drop:
            months_to_drop -= set(
                table.partitions_of(read_unaffected_rows(months_to_drop))
            )
        merged = read_unaffected_rows(old_months | new_months).unionByName(incoming)
        table.replace(
            uuid.uuid4().hex,
            merged,
            (old_months | new_months) - months_to_drop,
            months_to_drop,
        )

    def read(self) -> DataFrame:
        """Read all flights, including the `flight_month` partition column."""
        return self._table.scan()
