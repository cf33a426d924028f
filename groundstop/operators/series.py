"""Window operators over hourly time series.

They expect one row per key and hour, so window partition size is bounded by the time range
regardless of skew in the raw reports. All of them use the same partitioning and ordering, so
chaining them requires only one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from groundstop.columns import lag_column_name, rolling_column_name
from groundstop.functions.times import hour_number


def _cumulative_window(key: str, time_col: str) -> WindowSpec:
    return (
        Window.partitionBy(key)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def latest_value(column: str, time_col: str) -> Column:
    """Return an aggregate expression for a column's latest non-null value."""
    return F.max_by(column, F.when(F.isnotnull(column), F.col(time_col)))


def get_carryover_values(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """For each key, return the last non-null value from preceding keys as `<column>_carried`.

    The unpartitioned window processes one row per key: at most 26^4 for ICAO codes.
    """
    prior_keys = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    latest_df = df.groupBy(key).agg(
        *(latest_value(name, time_col).alias(name) for name in columns)
    )
    return latest_df.select(
        key,
        *(
            F.last(name, True).over(prior_keys).alias(f"{name}_carried")
            for name in columns
        ),
    )


def forward_fill(
    df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    carryover: DataFrame | None = None,
) -> DataFrame:
    """Forward-fill nulls within each key.

    If given, `carryover` (from `get_carryover_values`) is used to fill leading nulls.
    """
    window = _cumulative_window(key, time_col)
    fill_exprs = {name: F.last(name, True).over(window) for name in columns}
    if carryover is None:
        return df.withColumns(fill_exprs)
    coalesced = {
        name: F.coalesce(expr, f"{name}_carried") for name, expr in fill_exprs.items()
    }
    return df.join(carryover, key, "left").withColumns(coalesced).select(df.columns)


def fill_with_age(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill within each key, adding `n_filled` and `max_age_hours` for the filled values."""
    window = _cumulative_window(key, time_col)
    current_hour = F.col("_now")
    ages = {
        f"_{name}_age": current_hour
        - F.last(F.when(F.isnotnull(name), current_hour), True).over(window)
        for name in columns
    }
    ages_df = df.withColumn("_now", hour_number(F.col(time_col))).withColumns(ages)
    return forward_fill(ages_df, key, time_col, columns).select(
        *df.columns,
        sum(F.when(F.col(age) > 0, 1).otherwise(0) for age in ages).alias("n_filled"),
        F.greatest(F.lit(0), *ages).alias("max_age_hours"),
    )


def lag_features(
    key: str, time_col: str, columns: Sequence[str], offsets: Sequence[int]
) -> dict[str, Column]:
    """Return a lag expression for each column and row offset."""
    window = Window.partitionBy(key).orderBy(time_col)
    return {
        lag_column_name(name, n): F.lag(name, n).over(window)
        for name in columns
        for n in offsets
    }


def rolling_means(
    key: str, time_col: str, columns: Sequence[str], sizes: Sequence[int]
) -> dict[str, Column]:
    """Return row-based rolling means that include the current row and allow partial windows."""
    windows = {
        n: Window.partitionBy(key).orderBy(time_col).rowsBetween(1 - n, 0)
        for n in sizes
    }
    return {
        rolling_column_name(name, n): F.avg(name).over(windows[n])
        for name in columns
        for n in sizes
    }


def hour_range_window(key: str, hour_col: str, start: int, end: int) -> WindowSpec:
    """Return a range window from hour offset `start` to `end` over an `hour_number` column."""
    return Window.partitionBy(key).orderBy(hour_col).rangeBetween(start, end)


def find_gaps(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the ranges of missing hours between consecutive rows of each key."""
    previous = F.col("_previous")
    current = F.col(time_col)
    step = F.expr("INTERVAL 1 HOUR")
    window = Window.partitionBy(key).orderBy(time_col)
    return (
        df.select(key, time_col, F.lag(time_col).over(window).alias("_previous"))
        .filter(current > previous + step)
        .select(
            key,
            (previous + step).alias("gap_start"),
            (current - step).alias("gap_end"),
            (hour_number(current) - hour_number(previous) - 1).alias("n_missing_hours"),
        )
    )


def consecutive_run_id(key: str, time_col: str) -> Column:
    """Return an ID for each run of consecutive hours within a key (gaps and islands)."""
    return hour_number(F.col(time_col)) - F.row_number().over(
        Window.partitionBy(key).orderBy(time_col)
    )
