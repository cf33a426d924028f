"""Column name groups shared between pipeline stages. The order within each group is fixed."""

# Nullable measurements. Precipitation and the flags default to 0 instead.
MEASUREMENT_COLUMNS = (
    "temp_c",
    "dew_point_c",
    "wind_speed_ms",
    "visibility_m",
    "ceiling_m",
)
FLAG_COLUMNS = ("is_fog", "is_rain", "is_snow", "is_thunder")
WEATHER_FEATURES = (*MEASUREMENT_COLUMNS, "precip_depth_mm", *FLAG_COLUMNS)

CALENDAR_FEATURES = ("hour", "month", "day_of_week")

LAG_COLUMNS = (
    "wind_speed_ms",
    "visibility_m",
    "precip_depth_mm",
    "is_thunder",
    "is_snow",
)
LAG_OFFSETS = (1, 3)
ROLLING_COLUMNS = ("wind_speed_ms", "precip_depth_mm", "is_snow", "is_thunder")
ROLLING_WINDOW_SIZES = (6, 12)


def lag_column_name(column: str, offset: int) -> str:
    return f"{column}_lag{offset}"


def rolling_column_name(column: str, window_size: int) -> str:
    return f"{column}_roll{window_size}"


# Map each lag and rolling feature to its source weather column.
LAG_FEATURES = {
    lag_column_name(column, offset): column
    for column in LAG_COLUMNS
    for offset in LAG_OFFSETS
}
ROLLING_MEANS = {
    rolling_column_name(column, size): column
    for column in ROLLING_COLUMNS
    for size in ROLLING_WINDOW_SIZES
}
HISTORY_FEATURES = LAG_FEATURES | ROLLING_MEANS

FEATURES = (*WEATHER_FEATURES, *CALENDAR_FEATURES, *HISTORY_FEATURES)

# Map each interaction feature to the (measurement, flag) columns that are multiplied to compute it.
INTERACTIONS = {
    "wind_x_snow": ("wind_speed_ms", "is_snow"),
    "temp_x_rain": ("temp_c", "is_rain"),
    "vis_x_fog": ("visibility_m", "is_fog"),
}

METRICS = ("avg_arr_delay", "percent_cancelled", "percent_diverted")
Z_SCORES = ("z_delay", "z_cancelled", "z_diverted")
LABEL = "disruption_index"

AIRPORT_PREFIX = "airport_"
SCORE_COLUMNS = ("raw_prediction", "score", "band")

STATION_HOUR_KEY = ("icao", "hour_ts")
AIRPORT_HOUR_KEY = ("airport_code", "hour_ts")
