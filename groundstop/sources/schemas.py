"""Declared schemas for every table that the jobs read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructType

from groundstop.columns import LABEL, METRICS, WEATHER_FEATURES


@dataclass(frozen=True)
class TableSpec:
    """Specification of a table stored in a folder as `<name>.parquet` or `<name>.csv`.

    Attributes:
        name: The file or folder name, without extension.
        types: Data type of each column. A missing `line_no` is derived from the file order.
        defaults: Optional columns and their default values.
        aliases: Mapping from alternative column names to canonical names.
        has_free_text: Whether values may contain line breaks, making CSV files non-splittable.
    """

    name: str
    types: Mapping[str, str]
    defaults: Mapping[str, str | None] = field(default_factory=dict)
    aliases: Mapping[str, str] = field(default_factory=dict)
    has_free_text: bool = False

    def without(self, column: str) -> TableSpec:
        return replace(self, types={k: v for k, v in self.types.items() if k != column})


def build_schema(types: Mapping[str, str]) -> StructType:
    """Build a schema from a mapping of column names to DDL types."""
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    )


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_RECEIVED_AT_TYPES = {"received_at": "timestamp_ntz"}
_PACKED_FILE_TYPES = {
    "file_name": "string",
    **_RECEIVED_AT_TYPES,
    "file_bytes": "binary",
}

FLIGHTS = TableSpec(
    "flights",
    {
        **_columns_of_type(
            "string", "source_file", "fl_date", "op_unique_carrier", "origin"
        ),
        "crs_dep_time": "int",
        **_columns_of_type("double", "arr_delay", "cancelled", "diverted"),
        **_RECEIVED_AT_TYPES,
    },
    defaults={"source_file": None, "received_at": None},
)
NUMBERED_FLIGHTS = replace(FLIGHTS, types={**FLIGHTS.types, "op_carrier_fl_num": "int"})
OBSERVATIONS = TableSpec(
    "observations",
    {
        **_columns_of_type("string", "source_file", "obs_date"),
        **_columns_of_type("string", "tmp", "dew", "wnd", "vis", "cig", "aa1", "aw1"),
        **_RECEIVED_AT_TYPES,
    },
    defaults=dict.fromkeys(("dew", "cig", "aa1", "aw1", "received_at")),
    has_free_text=True,
)
WEATHER_FILES = TableSpec("weather_files", _PACKED_FILE_TYPES)
FLIGHT_ARCHIVES = TableSpec("flight_archives", _PACKED_FILE_TYPES)
SCENARIOS = TableSpec(
    "scenarios",
    {
        "scenario_id": "bigint",
        "airport_code": "string",
        **_columns_of_type("int", "month_of_year", "hour_of_day", "day_of_week"),
        **_columns_of_type(
            "double", "temp_c", "wind_speed_ms", "visibility_m", "precip_depth_mm"
        ),
        **_columns_of_type("boolean", "is_snow", "is_thunder", "is_fog"),
        **_RECEIVED_AT_TYPES,
    },
    defaults={"received_at": None},
)
SCORE_HISTORY = TableSpec(
    "score_history",
    {
        "line_no": "bigint",
        **_columns_of_type("string", "scored_hour", "airport_code"),
        **_columns_of_type("double", "old_prediction", "old_score"),
    },
    defaults={"airport_code": "Unknown"},
    aliases={
        "hour_ts": "scored_hour",
        "timestamp": "scored_hour",
        "raw_prediction": "old_prediction",
        "final_score_0_100": "old_score",
    },
)
TARGET_AIRPORTS = TableSpec(
    "target_airports",
    _columns_of_type("string", "icao", "tz_name"),
    defaults={"tz_name": None},
)
STATIONS = TableSpec(
    "stations",
    {
        "line_no": "bigint",
        **_columns_of_type("string", "usaf", "wban", "icao", "station_name"),
    },
    has_free_text=True,
)
REMOTE_FILES = TableSpec("remote_files", {"remote_path": "string"})
REMOTE_RESPONSES = TableSpec(
    "remote_responses",
    {"remote_path": "string", "http_status": "int", "file_bytes": "binary"},
)
MODEL_FEATURES = TableSpec(
    "model_features", {"feature_name": "string", "feature_pos": "bigint"}
)
MODEL_NODES = TableSpec(
    "model_nodes",
    {
        **_columns_of_type("bigint", "node_id", "tree_id"),
        **_columns_of_type("boolean", "is_root", "is_leaf"),
        "feature_name": "string",
        "threshold": "double",
        **_columns_of_type("bigint", "below_id", "other_id", "missing_id"),
        "leaf_value": "double",
    },
)

# Intermediate tables, written by one pipeline step and read downstream.
STATION_LIST = TableSpec("station_list", {**STATIONS.types, "station_id": "string"})
CLEAN_WEATHER = TableSpec(
    "clean_weather",
    {
        "icao": "string",
        "hour_ts": "timestamp_ntz",
        **_columns_of_type("double", *WEATHER_FEATURES),
    },
)
FILTERED_FLIGHTS = TableSpec("filtered_flights", FLIGHTS.without("received_at").types)
DISRUPTION = TableSpec(
    "disruption",
    {
        "airport_code": "string",
        "hour_ts": "timestamp_ntz",
        **_columns_of_type("double", *METRICS, LABEL),
    },
)
PREDICTIONS = replace(SCORE_HISTORY, name="predictions")
