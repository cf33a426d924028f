"""Parse and clean numbers from untrusted text. Invalid values become null, never NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept 'NaN', 'Infinity', '12d' and hexadecimal floats.
_DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < math.inf, value)


def extract_packed_field(column: Column | str, index: int) -> Column:
    """Extract the comma-separated field at zero-based `index`, or an empty string if absent."""
    if index == 0:
        return F.substring_index(column, ",", 1)
    padded = F.concat(column, F.lit("," * index))
    return F.substring_index(F.substring_index(padded, ",", index + 1), ",", -1)


def try_parse_double(text: Column) -> Column:
    """Parse ASCII decimal text as a double, returning null if it is invalid.

    A sign, an exponent and surrounding spaces are allowed. Very large exponents overflow to
    infinity, so pass the result through `finite`.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def whole_number(value: Column) -> Column:
    """Cast a double to an int, returning null if it has a fractional part or overflows."""
    truncated = value.try_cast("int")
    return F.when(truncated == value, truncated)


def mask_values(
    value: Column,
    cap: float | None = None,
    replace: tuple[float, float] | None = None,
    fill: float | None = None,
) -> Column:
    """Replace the sentinel in `replace`, nullify values above `cap`, then set nulls to `fill`."""
    if replace is not None:
        sentinel, replacement = replace
        value = F.when(value == sentinel, float(replacement)).otherwise(value)
    if cap is not None:
        value = F.when(value <= cap, value)
    if fill is not None:
        value = F.coalesce(value, F.lit(float(fill)))
    return value


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Set near-zero values to zero to remove floating-point error from mixed-sign sums."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def round_for_comparison(value: Column | str) -> Column:
    """Round a mean to six decimals so summation order cannot affect ties or threshold checks."""
    return F.round(value, 6)
