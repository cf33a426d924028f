"""Aggregate expressions that handle constant input without errors or floating-point noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Means of equal values can differ by floating-point error, which must not count as variation.
_RELATIVE_TOLERANCE = 1e-13


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group contains at least two distinct values, ignoring rounding error."""
    min_value, max_value = F.min(value), F.max(value)
    return max_value - min_value > F.abs(max_value) * _RELATIVE_TOLERANCE


def deviation(value: Column | str) -> Column:
    """Compute the population standard deviation: exactly 0 if constant, null if empty."""
    return F.when(~has_multiple_values(value), 0.0).otherwise(F.stddev_pop(value))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation, or null if either column is constant.

    Both columns must be null in the same rows.
    """
    ratio = F.try_divide(F.covar_pop(x, y), deviation(x) * deviation(y))
    return F.when(F.abs(ratio) > 1.0, F.signum(ratio)).otherwise(ratio)


def _mean_squared_error(label: Column, prediction: Column) -> Column:
    error = prediction - label
    return F.avg(error * error)


def rmse(label: Column, prediction: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(_mean_squared_error(label, prediction))


def r2(label: Column, prediction: Column) -> Column:
    """Compute R-squared: negative if worse than predicting the mean, null for constant labels."""
    unexplained_fraction = F.try_divide(
        _mean_squared_error(label, prediction), F.var_pop(label)
    )
    return F.when(has_multiple_values(label), 1.0 - unexplained_fraction)
