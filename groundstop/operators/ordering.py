"""Global row numbering and ordered splits that avoid moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.functions.times import time_literal
from groundstop.session import broadcast_if_small, checkpoint


def number_presorted_rows(
    df: DataFrame, run_keys: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number to rows already sorted within runs, such as file blocks.

    A run is a contiguous sequence of rows read by one task, and `run_keys` orders the runs.
    Offsets come from the cumulative run lengths; the rows themselves are not shuffled.
    """
    keys = {f"_run{i}": column for i, column in enumerate(run_keys)}
    keyed_df = checkpoint(
        df.withColumns({**keys, "_serial": F.monotonically_increasing_id()})
    )
    run_stats = keyed_df.groupBy(*keys).agg(
        F.max("_serial").alias("last"), F.count("*").alias("n")
    )
    offset = F.sum("n").over(Window.orderBy(*keys)) - F.col("last")
    offsets_df = broadcast_if_small(
        checkpoint(run_stats.select(*keys, offset.alias("_shift")))
    )
    joined_df = keyed_df.join(offsets_df, list(keys))
    return joined_df.withColumn(output_col, F.col("_serial") + F.col("_shift")).drop(
        *keys, "_serial", "_shift"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, using a range-partitioned sort."""
    return number_presorted_rows(
        df.orderBy(*order_by), [F.spark_partition_id()], output_col
    )


def exact_fraction(fraction: float) -> Fraction:
    """Convert the train fraction to a `Fraction` so float rounding cannot shift the split."""
    if not 0 <= fraction < 1:
        raise ValueError(
            f"The train fraction must be at least 0 and below 1, not {fraction}."
        )
    return Fraction(fraction).limit_denominator()


def ordered_split(df: DataFrame, order_by: Sequence[str], fraction: float) -> DataFrame:
    """Add `split`: 'train' for the rows that sort before row floor(fraction * n) + 1, else 'test'.

    The cutoff row is found one sort column at a time, using row counts per value. The columns
    must be non-null and low-cardinality, like airports and calendar hours. The table itself
    is neither sorted nor shuffled.
    """
    ratio = exact_fraction(fraction)
    n_rows = F.sum("count").over(Window.partitionBy())
    offset = F.call_function("div", n_rows * ratio.numerator, F.lit(ratio.denominator))
    candidates, cutoff = df, []
    for column in order_by:
        rows_before = F.sum("count").over(Window.orderBy(column)) - F.col("count")
        cutoff_row = (
            candidates.groupBy(column)
            .count()
            .withColumn("offset", offset - rows_before)
            .filter(F.col("offset").between(0, F.col("count") - 1))
            .first()
        )
        if cutoff_row is None:
            return df.withColumn("split", F.lit("test"))
        value = cutoff_row[column]
        literal = time_literal(value) if isinstance(value, date) else F.lit(value)
        cutoff.append(literal.alias(column))
        candidates = candidates.filter(F.col(column) == literal)
        offset = F.lit(cutoff_row["offset"])

    is_train = F.struct(*order_by) < F.struct(*cutoff)
    return df.withColumn("split", F.when(is_train, "train").otherwise("test"))
