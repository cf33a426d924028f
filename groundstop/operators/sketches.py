"""Approximate aggregations using fixed-size sketches that are built map-side and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.columns import LABEL
from groundstop.config import DEFAULTS, ScoreScale
from groundstop.functions.scores import clipped_score
from groundstop.operators.flights import with_schedule

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Distinct counts are exact up to 2^14 and have a relative standard error of 0.8% beyond.
DISTINCT_SKETCH_BITS = 14

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
INDEX_PER_MILLES = (1, 10, 500, 990, 999)


def delay_quantiles(filtered_flights: DataFrame) -> DataFrame:
    """Estimate the median and tail arrival delays per airport."""
    estimates = F.percentile_approx(
        "arr_delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filtered_flights.filter(F.isnotnull("arr_delay"))
        .groupBy(F.col("origin").alias("airport_code"))
        .agg(
            F.count("*").alias("n_delays"),
            *(estimates[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)),
        )
    )


def index_bounds(
    disruption: DataFrame, scale: ScoreScale = DEFAULTS.scale
) -> DataFrame:
    """Estimate quantiles of the disruption index and map them to the fixed score scale."""
    quantiles = [per_mille / 1000 for per_mille in INDEX_PER_MILLES]
    summary = disruption.agg(
        F.count(LABEL).alias("n_hours"),
        F.lit(list(INDEX_PER_MILLES)).alias("per_mille"),
        F.percentile_approx(LABEL, quantiles, QUANTILE_ACCURACY).alias("index_value"),
    )
    return summary.select(
        "n_hours", F.inline(F.arrays_zip("per_mille", "index_value"))
    ).select(
        "per_mille",
        "n_hours",
        "index_value",
        clipped_score(F.col("index_value"), scale).alias("score"),
    )


def hour_coverage(flights: DataFrame) -> DataFrame:
    """Estimate each carrier's distinct airport-hour count, per year and over 'all' years."""
    sketch = F.theta_sketch_agg(F.xxhash64("origin", "hour_ts"), DISTINCT_SKETCH_BITS)
    yearly_df = (
        with_schedule(flights)
        .filter(F.isnotnull("op_unique_carrier") & F.isnotnull("origin"))
        .groupBy("op_unique_carrier", F.year("hour_ts").alias("year"))
        .agg(F.count("hour_ts").alias("n_flights"), sketch.alias("sketch"))
        .filter(F.col("n_flights") > 0)
    )
    periods = F.array(F.col("year").cast("string"), F.lit("all"))
    merged_sketch = F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    return (
        yearly_df.withColumn("period", F.explode(periods))
        .groupBy("op_unique_carrier", "period")
        .agg(
            F.sum("n_flights").alias("n_flights"),
            F.theta_sketch_estimate(merged_sketch).alias("approx_hours"),
        )
    )
