"""Means per airport-hour, computed directly or incrementally from additive totals.

This is the only step that shuffles row-level data, and Spark applies map-side aggregation
first. The output is not skewed by hubs: every airport has at most 8,784 rows a year.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.functions.numbers import snap_to_zero


@dataclass(frozen=True)
class Rollup:
    """Specification of an hourly aggregate table.

    Attributes:
        keys: The airport and hour columns.
        count: The name of the row count column.
        means: A mapping from each output column to the source column it averages.
    """

    keys: tuple[str, str]
    count: str
    means: Mapping[str, str]

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.keys, *self.means.values())

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, self.count, *self.means)

    @property
    def additive(self) -> list[str]:
        return [name for name in self.total_types if name not in self.keys]

    @property
    def total_types(self) -> dict[str, str]:
        """The schema of `totals`, as a mapping from column name to type."""
        return {
            **dict(zip(self.keys, ("string", "timestamp_ntz"))),
            self.count: "bigint",
            **{f"{name}_sum": "double" for name in self.means},
            **{f"{name}_n": "bigint" for name in self.means},
        }

    def averages(self) -> list[Column]:
        """Return aggregate expressions for the row count and means, ignoring nulls per column."""
        means = (
            snap_to_zero(F.avg(source)).alias(name)
            for name, source in self.means.items()
        )
        return [F.count("*").alias(self.count), *means]

    def average(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Compute `averages` per hour, excluding rows with a null hour."""
        return self._per_hour(df, group_cols, self.averages())

    def totals(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Aggregate like `average`, but return a sum and a non-null count instead of each mean."""
        sources = self.means.items()
        sums = (
            F.sum(source).cast("double").alias(f"{name}_sum")
            for name, source in sources
        )
        counts = (F.count(source).alias(f"{name}_n") for name, source in sources)
        return self._per_hour(
            df, group_cols, [F.count("*").alias(self.count), *sums, *counts]
        )

    def row_totals(self, df: DataFrame) -> DataFrame:
        """Project each row with a non-null hour to the `totals` schema for later aggregation."""
        sources = self.means.items()
        return df.filter(F.isnotnull(self.keys[1])).select(
            *self.keys,
            F.lit(1).cast("bigint").alias(self.count),
            *(
                F.col(source).cast("double").alias(f"{name}_sum")
                for name, source in sources
            ),
            *(
                F.isnotnull(source).cast("bigint").alias(f"{name}_n")
                for name, source in sources
            ),
        )

    def combine(self, totals: DataFrame) -> DataFrame:
        """Sum partial totals by airport and hour."""
        return totals.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self.additive)
        )

    def means_of_totals(self) -> dict[str, Column]:
        """Return expressions that compute the means from the columns of `totals`."""
        return {
            name: snap_to_zero(F.try_divide(f"{name}_sum", f"{name}_n"))
            for name in self.means
        }

    def _per_hour(
        self, df: DataFrame, group_cols: Sequence[str], aggs: list[Column]
    ) -> DataFrame:
        # A filter on the hour would be pushed down to the scan and parse every timestamp twice.
        has_hour = (F.count(self.keys[1]) > 0).alias("_is_timed")
        aggregated_df = df.groupBy(*group_cols, *self.keys).agg(has_hour, *aggs)
        return aggregated_df.filter("_is_timed").drop("_is_timed")
