"""Decoding of packed weather reports."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from math import inf
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.config import DEFAULTS
from groundstop.functions.codes import extract_icao_from_file_name
from groundstop.functions.numbers import (
    finite,
    try_parse_double,
    mask_values,
    extract_packed_field,
)
from groundstop.functions.times import parse_timestamp


@dataclass(frozen=True)
class PackedFieldSpec:
    """Rules for extracting a numeric field from a packed column and decoding it into a measure.

    Attributes:
        field: Zero-based index of the comma-separated field to extract.
        measure: Output column name, if the packed column holds a measure.
        divisor: Raw units per unit of the measure.
        missing_code: Raw sentinel value meaning "not measured".
        cap: Maximum plausible value of the measure.
        if_missing_code: Optional replacement for the sentinel value.
        if_null: Optional fill value for nulls.
    """

    field: int
    measure: str | None = None
    divisor: int = 1
    missing_code: int | None = None
    cap: float | None = None
    if_missing_code: float | None = None
    if_null: float | None = None


# Units, sentinel values and limits for the packed columns of an hourly surface report.
PACKED_FIELD_SPECS = {
    "tmp": PackedFieldSpec(0, "temp_c", divisor=10, missing_code=9999, cap=100),
    "dew": PackedFieldSpec(0, "dew_point_c", divisor=10, missing_code=9999, cap=100),
    "wnd": PackedFieldSpec(3, "wind_speed_ms", divisor=10, missing_code=9999, cap=100),
    "vis": PackedFieldSpec(0, "visibility_m", missing_code=999999, cap=100000),
    "cig": PackedFieldSpec(0, "ceiling_m", missing_code=99999, if_missing_code=30000),
    "aa1": PackedFieldSpec(
        1, "precip_depth_mm", divisor=10, missing_code=9999, cap=1000, if_null=0
    ),
    "aw1": PackedFieldSpec(0),
}
OPTIONAL_PACKED_COLUMNS = ("dew", "cig", "aa1", "aw1")

# The inclusive ranges of present-weather codes that set each flag.
FLAG_CODES = {
    "is_fog": ((10, 49),),
    "is_rain": ((50, 69), (80, 84)),
    "is_snow": ((70, 79), (85, 89)),
    "is_thunder": ((90, inf),),
}


def with_report_keys(raw_df: DataFrame) -> DataFrame:
    """Add `observed_at`, derive `icao` if absent, and add missing optional columns as nulls."""
    new_columns = {
        name: F.lit(None).cast("string")
        for name in OPTIONAL_PACKED_COLUMNS
        if name not in raw_df.columns
    }
    if "icao" not in raw_df.columns:
        new_columns["icao"] = extract_icao_from_file_name("source_file")
    return raw_df.withColumns(
        {**new_columns, "observed_at": parse_timestamp(F.col("obs_date"))}
    )


def with_raw_numbers(reports_df: DataFrame) -> DataFrame:
    """Parse packed columns for `raw_number`. Separate projections ensure each step runs once."""
    fields = {
        f"_{name}": extract_packed_field(name, spec.field)
        for name, spec in PACKED_FIELD_SPECS.items()
    }
    return reports_df.withColumns(fields).withColumns(
        {f: try_parse_double(F.col(f)) for f in fields}
    )


def raw_number(column_name: str) -> Column:
    """Return a packed column's unscaled value from the output of `with_raw_numbers`."""
    return finite(f"_{column_name}")


def _decode_measure(name: str, spec: PackedFieldSpec) -> Column:
    replacement = (
        None
        if spec.if_missing_code is None
        else (spec.missing_code, spec.if_missing_code)
    )
    scaled = mask_values(raw_number(name), replace=replacement) / spec.divisor
    return mask_values(scaled, cap=spec.cap, fill=spec.if_null).alias(spec.measure)


def _decode_flags() -> list[Column]:
    code = raw_number("aw1")
    return [
        F.when(reduce(or_, (code.between(*bounds) for bounds in ranges)), 1)
        .otherwise(0)
        .alias(flag)
        for flag, ranges in FLAG_CODES.items()
    ]


def decode_observations(
    raw_df: DataFrame,
    precip_cap_mm: float = DEFAULTS.precip_cap_mm,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decode each report into airport, time, six measures and four flags, plus the `keep` columns.

    A malformed value affects only its own measure. Quality codes are ignored.
    """
    specs = {
        **PACKED_FIELD_SPECS,
        "aa1": replace(PACKED_FIELD_SPECS["aa1"], cap=precip_cap_mm),
    }
    measures = [
        _decode_measure(name, spec) for name, spec in specs.items() if spec.measure
    ]
    reports_df = with_raw_numbers(with_report_keys(raw_df))
    return reports_df.select(*keep, "icao", "observed_at", *measures, *_decode_flags())
