"""DuckDB reference queries for the weather jobs, independent of the library's constants."""

MEASURES = ("temp_c", "dew_point_c", "wind_speed_ms", "visibility_m", "ceiling_m")
WEATHER = (*MEASURES, "precip_depth_mm", "is_fog", "is_rain", "is_snow", "is_thunder")
LAG_COLUMNS = (
    "wind_speed_ms",
    "visibility_m",
    "precip_depth_mm",
    "is_thunder",
    "is_snow",
)
ROLLING_COLUMNS = ("wind_speed_ms", "precip_depth_mm", "is_snow", "is_thunder")
FEATURES = (
    *WEATHER,
    *("hour", "month", "day_of_week"),
    *(f"{name}_lag{n}" for name in LAG_COLUMNS for n in (1, 3)),
    *(f"{name}_roll{n}" for name in ROLLING_COLUMNS for n in (6, 12)),
)


def expand_template(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """Substitute each name for `@` in the template and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def strict_timestamp_sql(expr: str, separator: str) -> str:
    pattern = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{separator}([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMP) END"


def _parse_number_sql(column: str, field_index: int | str) -> str:
    field_expr = f"trim(split_part({column}, ',', {field_index} + 1), ' ')"
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({field_expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def hourly_means_sql(condition: str) -> str:
    """Build a query for hourly means of the reports that have a timestamp and match `condition`."""
    return f"""
SELECT icao, date_trunc('hour', observed_at) AS hour_ts, count(*) AS n_reports,
       {expand_template("CASE WHEN abs(avg(@)) <= 1e-9 THEN 0 ELSE avg(@) END AS @", WEATHER)}
FROM ({RECEIVED_REPORTS}) WHERE observed_at IS NOT NULL AND {condition} GROUP BY ALL
"""


_RAW_NUMBERS = f"""
SELECT *, split_part(source_file, '_', 1) AS icao, {strict_timestamp_sql("obs_date", "T")} AS observed_at,
       {_parse_number_sql("tmp", 0)} AS t, {_parse_number_sql("dew", 0)} AS d, {_parse_number_sql("wnd", 3)} AS w,
       {_parse_number_sql("vis", 0)} AS v, {_parse_number_sql("cig", 0)} AS c, {_parse_number_sql("aa1", 1)} AS p,
       {_parse_number_sql("aw1", 0)} AS code
FROM observations
"""

RECEIVED_REPORTS = f"""
SELECT icao, observed_at,
       CASE WHEN t <= 1000 THEN t / 10 END AS temp_c,
       CASE WHEN d <= 1000 THEN d / 10 END AS dew_point_c,
       CASE WHEN w <= 1000 THEN w / 10 END AS wind_speed_ms,
       CASE WHEN v <= 100000 THEN v END AS visibility_m,
       CASE WHEN c = 99999 THEN 30000 ELSE c END AS ceiling_m,
       CASE WHEN p <= 10000 THEN p / 10 ELSE 0 END AS precip_depth_mm,
       if(code BETWEEN 10 AND 49, 1, 0) AS is_fog,
       if(code BETWEEN 50 AND 69 OR code BETWEEN 80 AND 84, 1, 0) AS is_rain,
       if(code BETWEEN 70 AND 79 OR code BETWEEN 85 AND 89, 1, 0) AS is_snow,
       if(code >= 90, 1, 0) AS is_thunder,
       received_at
FROM ({_RAW_NUMBERS})
"""

DECODED_REPORTS = f"SELECT * EXCLUDE (received_at) FROM ({RECEIVED_REPORTS})"

HOURLY_WEATHER = hourly_means_sql("true")

CLEAN_WEATHER = f"""
SELECT icao, hour_ts, {expand_template("last_value(@ IGNORE NULLS) OVER everything AS @", WEATHER)}
FROM ({HOURLY_WEATHER}) WINDOW everything AS (ORDER BY icao, hour_ts)
"""

NUMBERED_CLEAN_WEATHER = f"""
SELECT icao, hour_ts, row_number() OVER (ORDER BY icao, hour_ts) AS row_no, {expand_template("@", WEATHER)}
FROM ({CLEAN_WEATHER})
"""

FILLED_PER_AIRPORT = f"""
SELECT icao, hour_ts, {expand_template("@", WEATHER)},
       {expand_template("if(@_from < hour_ts, 1, 0)", WEATHER, " + ")} AS n_filled,
       date_diff('hour', least({expand_template("@_from", WEATHER)}), hour_ts) AS max_age_hours
FROM (
    SELECT icao, hour_ts, {expand_template("last_value(h.@ IGNORE NULLS) OVER airport AS @", WEATHER)},
           {expand_template("max(if(h.@ IS NULL, NULL, hour_ts)) OVER airport AS @_from", WEATHER)}
    FROM ({HOURLY_WEATHER}) h WINDOW airport AS (PARTITION BY icao ORDER BY hour_ts)
)
"""

_LAG_TEMPLATE = "lag(@, 1) OVER airport AS @_lag1, lag(@, 3) OVER airport AS @_lag3"
_ROLLING_TEMPLATE = "avg(@) OVER last6 AS @_roll6, avg(@) OVER last12 AS @_roll12"


def weather_features_sql(filled_query: str) -> str:
    """Build the feature query from a query that returns forward-filled hourly weather."""
    return f"""
SELECT icao, hour_ts, ltrim(icao, 'K') AS airport_code, {expand_template("@", WEATHER)},
       hour(hour_ts)::INT AS hour, month(hour_ts)::INT AS month,
       (isodow(hour_ts) - 1)::INT AS day_of_week, {expand_template(_LAG_TEMPLATE, LAG_COLUMNS)}, {expand_template(_ROLLING_TEMPLATE, ROLLING_COLUMNS)}
FROM ({filled_query})
WINDOW airport AS (PARTITION BY icao ORDER BY hour_ts),
       last6 AS (PARTITION BY icao ORDER BY hour_ts ROWS 5 PRECEDING),
       last12 AS (PARTITION BY icao ORDER BY hour_ts ROWS 11 PRECEDING)
"""


WEATHER_FEATURES = weather_features_sql(CLEAN_WEATHER)

_CLOCK_LAG_TEMPLATE = (
    "max(@) FILTER (age = 1) AS @_lag1, max(@) FILTER (age = 3) AS @_lag3"
)
_CLOCK_ROLLING_TEMPLATE = "avg(@) FILTER (age < 6) AS @_roll6, avg(@) AS @_roll12"

CLOCK_WINDOW_FEATURES = f"""
WITH filled AS ({FILLED_PER_AIRPORT}),
pairs AS (
    SELECT a.icao, a.hour_ts, age, {expand_template("b.@", LAG_COLUMNS)}
    FROM (SELECT icao, hour_ts, unnest(range(12)) AS age FROM filled) a
    JOIN filled b ON b.icao = a.icao AND b.hour_ts = a.hour_ts - to_hours(age)
)
SELECT icao, hour_ts, {expand_template(_CLOCK_LAG_TEMPLATE, LAG_COLUMNS)}, {expand_template(_CLOCK_ROLLING_TEMPLATE, ROLLING_COLUMNS)},
       (count(*) FILTER (age < 6))::INT AS n_hours6, count(*)::INT AS n_hours12
FROM pairs GROUP BY icao, hour_ts
"""

INTERACTION_TERMS = """
wind_speed_ms * is_snow AS wind_x_snow, temp_c * is_rain AS temp_x_rain,
visibility_m * is_fog AS vis_x_fog
"""

INTERACTION_FEATURES = (
    f"SELECT icao, hour_ts, {INTERACTION_TERMS} FROM ({CLEAN_WEATHER})"
)

_DECODE_STATUSES = ("absent", "malformed", "missing_code", "over_cap", "usable")

DECODE_QUALITY = f"""
WITH cells AS (
    SELECT icao, unnest(['tmp', 'dew', 'wnd', 'vis', 'cig', 'aa1', 'aw1']) AS packed_column,
           unnest([tmp, dew, wnd, vis, cig, aa1, aw1]) AS cell,
           unnest([t, d, w, v, c, p, code]) AS number,
           unnest([9999, 9999, 9999, 999999, 99999, 9999, NULL]) AS missing_code,
           unnest([1000, 1000, 1000, 100000, NULL, 10000, NULL]) AS cap
    FROM ({_RAW_NUMBERS})
),
judged AS (
    SELECT icao, packed_column,
           CASE WHEN coalesce(cell, '') = '' THEN 'absent' WHEN number IS NULL THEN 'malformed'
                WHEN number = missing_code THEN 'missing_code' WHEN number > cap THEN 'over_cap'
                ELSE 'usable' END AS verdict
    FROM cells
)
SELECT icao, packed_column, count(*) AS n_reports,
       {expand_template("count(*) FILTER (verdict = '@') AS n_@", _DECODE_STATUSES)}
FROM judged GROUP BY ALL
"""

DUPLICATE_REPORTS = f"""
SELECT icao, observed_at, count(*) AS n_reports,
       count(DISTINCT [tmp, dew, wnd, vis, cig, aa1, aw1]) AS n_variants,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({_RAW_NUMBERS}) WHERE observed_at IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

WEATHER_GAPS = f"""
SELECT icao, hour_ts + INTERVAL 1 HOUR AS gap_start, next_ts - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour_ts, next_ts) - 1 AS n_missing_hours
FROM (
    SELECT icao, hour_ts, lead(hour_ts) OVER (PARTITION BY icao ORDER BY hour_ts) AS next_ts
    FROM ({HOURLY_WEATHER})
) WHERE date_diff('hour', hour_ts, next_ts) > 1
"""

CORRECTED_PRECIPITATION = f"""
SELECT icao, date_trunc('hour', observed_at) AS hour_ts,
       avg(if(p <= 10000, p / 10, 0)) AS precip_depth_mm,
       avg(if(p <= 9990, p / 10, 0)) AS corrected_mm,
       count(*) FILTER (p > 9990 AND p <= 10000) AS n_corrected
FROM ({_RAW_NUMBERS}) WHERE observed_at IS NOT NULL GROUP BY ALL
"""

CROSS_AIRPORT_FILL_AUDIT = f"""
WITH cells AS (
    SELECT icao, hour_ts, unnest([{expand_template("'@'", MEASURES)}]) AS measure,
           unnest([{expand_template("@", MEASURES)}]) AS reading
    FROM ({HOURLY_WEATHER})
),
known AS (
    SELECT icao, measure, min(hour_ts) AS since, arg_max(reading, hour_ts) AS latest
    FROM cells WHERE reading IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT icao, measure, count(*) AS n_hours, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour
    FROM cells LEFT JOIN known USING (icao, measure)
    WHERE since IS NULL OR hour_ts < since GROUP BY ALL
)
SELECT gaps.*, known.icao AS donor_icao, known.latest AS borrowed_value
FROM gaps ASOF LEFT JOIN known ON gaps.measure = known.measure AND gaps.icao > known.icao
"""
