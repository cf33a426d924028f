"""Validate what-if scenarios and convert them to model inputs."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.columns import AIRPORT_PREFIX, FEATURES, HISTORY_FEATURES, INTERACTIONS
from groundstop.config import DEFAULTS, ScoreScale
from groundstop.functions.codes import concat_matching_names
from groundstop.functions.numbers import finite
from groundstop.functions.scores import clipped_score, severity_band
from groundstop.operators.weather import with_interactions
from groundstop.session import broadcast_if_small, checkpoint

# Valid range (inclusive) for each scenario input.
ALLOWED_RANGES = {
    "month_of_year": (1, 12),
    "hour_of_day": (0, 23),
    "day_of_week": (0, 6),
    "temp_c": (-20, 45),
    "wind_speed_ms": (0, 35),
    "visibility_m": (0, 16000),
    "precip_depth_mm": (0, 50),
}
INPUT_FLAGS = ("is_snow", "is_thunder", "is_fog")
INPUT_MEASURES = ("temp_c", "wind_speed_ms", "visibility_m", "precip_depth_mm")

# Assumed values for measurements that a scenario does not provide.
DEW_POINT_SPREAD_C = 2.0
FOG_CEILING_M = 500.0
CLEAR_CEILING_M = 30000.0

# The axes of the risk grid, and the default settings that all its cells share.
GRID_AXES = {
    "hour_of_day": range(24),
    "wind_speed_ms": range(0, 36, 5),
    "weather_kind": ("clear", "snow", "thunder", "fog"),
}
GRID_DEFAULTS = {
    "month_of_year": 1,
    "day_of_week": 2,
    "temp_c": 15.0,
    "visibility_m": 10000.0,
    "precip_depth_mm": 0.0,
}

ALL_FEATURES = (*FEATURES, *INTERACTIONS)


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def validate_scenarios(scenarios: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `is_valid` and `failed_columns`. `airports` must hold the distinct known codes."""
    known_df = checkpoint(
        airports.select("airport_code", F.lit(True).alias("is_known"))
    )
    failures = {
        "airport_code": F.isnull("is_known"),
        **{name: F.isnull(name) for name in INPUT_FLAGS},
        **{
            name: F.isnull(name) | ~F.col(name).between(*bounds)
            for name, bounds in ALLOWED_RANGES.items()
        },
    }
    failed_cols = concat_matching_names(
        {name: failures[name] for name in sorted(failures)}
    )
    return scenarios.join(broadcast_if_small(known_df), "airport_code", "left").select(
        *scenarios.columns,
        (failed_cols == "").alias("is_valid"),
        failed_cols.alias("failed_columns"),
    )


def with_current_conditions(scenarios: DataFrame) -> DataFrame:
    """Derive the ten weather columns and the calendar features from the scenario inputs."""
    measures = {name: finite(F.col(name).cast("double")) for name in INPUT_MEASURES}
    flags = {name: _indicator(F.col(name)) for name in INPUT_FLAGS}
    derived = {
        "is_rain": _indicator(
            (measures["precip_depth_mm"] > 0) & (flags["is_snow"] == 0)
        ),
        "dew_point_c": measures["temp_c"] - DEW_POINT_SPREAD_C,
        "ceiling_m": F.when(F.col("is_fog"), FOG_CEILING_M).otherwise(CLEAR_CEILING_M),
        "hour": F.col("hour_of_day"),
        "month": F.col("month_of_year"),
    }
    return scenarios.withColumns({**measures, **flags, **derived})


def with_steady_state_history(conditions: DataFrame) -> DataFrame:
    """Add lag and rolling mean features, assuming constant weather over the preceding hours."""
    return conditions.withColumns(
        {name: F.col(source) for name, source in HISTORY_FEATURES.items()}
    )


def with_scenario_features(scenarios: DataFrame) -> DataFrame:
    """Add all model features to each scenario."""
    return with_steady_state_history(
        with_interactions(with_current_conditions(scenarios))
    )


def model_input(name: str, columns: Collection[str]) -> Column:
    """Resolve a model input name to a feature, an airport indicator, or 0 if unavailable."""
    if name.startswith(AIRPORT_PREFIX):
        return _indicator(F.col("airport_code") == name.removeprefix(AIRPORT_PREFIX))
    if name in ALL_FEATURES and name in columns:
        return F.col(name).cast("double")
    return F.lit(0.0)


def align_features(df: DataFrame, input_names: Sequence[str]) -> DataFrame:
    """Add a `features` array in model input order, and flag airports in the model's vocabulary."""
    features = F.array(*(model_input(name, df.columns) for name in input_names))
    is_known = F.concat(F.lit(AIRPORT_PREFIX), "airport_code").isin(list(input_names))
    return df.withColumns(
        {
            "features": features.cast("array<double>"),
            "airport_known": F.coalesce(is_known, F.lit(False)),
        }
    )


def with_score(predictions: DataFrame, scale: ScoreScale = DEFAULTS.scale) -> DataFrame:
    """Add the clipped `score` and severity `band` derived from `raw_prediction`."""
    scored_df = predictions.withColumn(
        "score", clipped_score(F.col("raw_prediction"), scale)
    )
    return scored_df.withColumn("band", severity_band(F.col("score"), scale))


def build_scenario_grid(airports: DataFrame) -> DataFrame:
    """Generate one scenario per airport and risk grid cell."""
    # Repartition first, because each airport explodes into hundreds of rows.
    grid = airports.repartition(airports.sparkSession.sparkContext.defaultParallelism)
    for name, values in GRID_AXES.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    flags = {
        name: F.col("weather_kind") == name.removeprefix("is_") for name in INPUT_FLAGS
    }
    defaults = {name: F.lit(value) for name, value in GRID_DEFAULTS.items()}
    return grid.withColumns({**defaults, **flags})
