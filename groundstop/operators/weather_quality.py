"""Data quality audits for the raw weather reports and the cleaning steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.columns import MEASUREMENT_COLUMNS, STATION_HOUR_KEY
from groundstop.config import TRUE_PRECIP_CAP_MM
from groundstop.functions.numbers import snap_to_zero
from groundstop.operators.decode import (
    PACKED_FIELD_SPECS,
    PackedFieldSpec,
    with_report_keys,
    raw_number,
    with_raw_numbers,
)
from groundstop.operators.series import latest_value
from groundstop.operators.weather import filter_timestamped_reports

_DECODE_STATUSES = (
    "n_absent",
    "n_malformed",
    "n_missing_code",
    "n_over_cap",
    "n_usable",
)


def _decode_status_index(name: str, spec: PackedFieldSpec) -> Column:
    """Return the index of the first status in `_DECODE_STATUSES` that applies to a packed field."""
    number = raw_number(name)
    raw_cap = None if spec.cap is None else spec.cap * spec.divisor
    return (
        F.when(F.isnull(name) | (F.col(name) == ""), 0)
        .when(number.isNull(), 1)
        .when(number == F.lit(spec.missing_code), 2)
        .when(number > F.lit(raw_cap), 3)
        .otherwise(4)
    )


def decode_quality(raw_df: DataFrame) -> DataFrame:
    """Count values by decode status for each airport and packed column."""
    statuses = with_raw_numbers(with_report_keys(raw_df)).select(
        "icao",
        *(
            _decode_status_index(name, spec).alias(name)
            for name, spec in PACKED_FIELD_SPECS.items()
        ),
    )
    return (
        statuses.unpivot("icao", list(PACKED_FIELD_SPECS), "packed_column", "verdict")
        .groupBy("icao", "packed_column")
        .agg(
            F.count("*").alias("n_reports"),
            *(
                F.count_if(F.col("verdict") == i).alias(name)
                for i, name in enumerate(_DECODE_STATUSES)
            ),
        )
    )


def find_duplicate_reports(raw_df: DataFrame) -> DataFrame:
    """Find duplicate reports by airport and timestamp; `n_variants` is 1 for exact duplicates."""
    variants = (
        with_report_keys(raw_df)
        .filter(F.isnotnull("observed_at"))
        .groupBy("icao", "observed_at", *PACKED_FIELD_SPECS)
        .agg(
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return (
        variants.groupBy("icao", "observed_at")
        .agg(
            F.sum("copies").alias("n_reports"),
            F.count("*").alias("n_variants"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        .filter(F.col("n_reports") > 1)
    )


def corrected_precipitation(decoded_df: DataFrame) -> DataFrame:
    """Return hourly precipitation as decoded and with the missing-value sentinel set to zero."""
    depth = F.col("precip_depth_mm")
    is_sentinel = depth > TRUE_PRECIP_CAP_MM
    return (
        filter_timestamped_reports(decoded_df)
        .groupBy(*STATION_HOUR_KEY)
        .agg(
            snap_to_zero(F.avg(depth)).alias("precip_depth_mm"),
            snap_to_zero(F.avg(F.when(is_sentinel, 0.0).otherwise(depth))).alias(
                "corrected_mm"
            ),
            F.count_if(is_sentinel).alias("n_corrected"),
        )
    )


def cross_airport_fill_audit(hourly_df: DataFrame) -> DataFrame:
    """Report leading nulls per airport and measurement, and the source a global fill would use."""
    window = (
        Window.partitionBy("icao")
        .orderBy("hour_ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    leading_null_hours = {
        f"{name}_leading": F.when(F.count(name).over(window) == 0, F.col("hour_ts"))
        for name in MEASUREMENT_COLUMNS
    }
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(leading_hour).alias("n_hours"),
            F.min(leading_hour).alias("first_hour"),
            F.max(leading_hour).alias("last_hour"),
            latest_value(name, "hour_ts").alias("latest"),
        )
        for name, leading_hour in zip(MEASUREMENT_COLUMNS, leading_null_hours)
    ]
    summary_df = (
        hourly_df.withColumns(leading_null_hours)
        .groupBy("icao")
        .agg(F.array(*summaries).alias("summaries"))
        .select("icao", F.inline("summaries"))
    )
    prior_airports = (
        Window.partitionBy("measure")
        .orderBy("icao")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_source_cols = {
        "donor_icao": F.last(F.when(F.isnotnull("latest"), F.col("icao")), True).over(
            prior_airports
        ),
        "borrowed_value": F.last("latest", True).over(prior_airports),
    }
    return (
        summary_df.withColumns(fill_source_cols)
        .filter(F.col("n_hours") > 0)
        .drop("latest")
    )
