"""DuckDB SQL equivalents of the weather impact jobs."""

from groundstop.plans.disruption_sql import DISRUPTION
from groundstop.plans.flights_sql import HOURLY_FLIGHT_METRICS
from groundstop.plans.training_sql import TRAINING_TABLE
from groundstop.plans.weather_sql import (
    CLEAN_WEATHER,
    FEATURES,
    FILLED_PER_AIRPORT,
    HOURLY_WEATHER,
    LAG_COLUMNS,
    ROLLING_COLUMNS,
    WEATHER,
    WEATHER_FEATURES,
    expand_template,
)

_METRICS = ("avg_arr_delay", "percent_cancelled", "percent_diverted")
_CORRELATION = """
CASE WHEN min(reading) < max(reading) AND min(disruption_index) < max(disruption_index)
     THEN corr(reading, disruption_index) END AS correlation
"""

WEATHER_AND_DISRUPTION = f"""
SELECT airport_code, d.hour_ts, {expand_template("@", (*WEATHER, *_METRICS))}, disruption_index
FROM ({CLEAN_WEATHER}) w
JOIN ({DISRUPTION}) d ON ltrim(icao, 'K') = airport_code AND w.hour_ts = d.hour_ts
"""

JOIN_COVERAGE = f"""
SELECT airport_code, count(n_reports) AS n_weather_hours, count(n_flights) AS n_flight_hours,
       count(n_reports + n_flights) AS n_matched,
       count(n_reports + n_flights) / nullif(count(n_flights), 0) AS matched_share
FROM (SELECT ltrim(icao, 'K') AS airport_code, hour_ts, n_reports FROM ({HOURLY_WEATHER}))
FULL JOIN ({HOURLY_FLIGHT_METRICS}) USING (airport_code, hour_ts) GROUP BY airport_code
"""

# Convert local time using the previous day's UTC offset, falling back to the next day's.
LOCAL_TIME_JOIN = f"""
WITH candidates AS (
    SELECT d.*, icao, tz_name,
           timezone('UTC', timezone(tz_name, hour_ts - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_old,
           timezone('UTC', timezone(tz_name, hour_ts + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS by_new
    FROM ({DISRUPTION}) d JOIN target_airports ON substr(icao, 2) = airport_code
    WHERE tz_name IN (SELECT name FROM pg_timezone_names())
),
converted AS (
    SELECT *, date_trunc('hour', if(timezone(tz_name, timezone('UTC', by_old)) <> hour_ts
                                    AND timezone(tz_name, timezone('UTC', by_new)) = hour_ts,
                                    by_new, by_old)) AS utc_hour
    FROM candidates
)
SELECT airport_code, c.hour_ts, c.icao, utc_hour, {expand_template("@", WEATHER)}, disruption_index
FROM converted c JOIN ({FILLED_PER_AIRPORT}) w ON w.icao = c.icao AND w.hour_ts = utc_hour
"""

TOP_DELAY_HOURS = f"""
SELECT airport_code, hour_ts,
       (row_number() OVER (PARTITION BY airport_code
                           ORDER BY round(avg_arr_delay, 6) DESC, hour_ts))::INT AS delay_rank,
       n_flights, {expand_template("@", _METRICS)}, wind_speed_ms, visibility_m, precip_depth_mm,
       {expand_template("@_roll6, @_roll12", ROLLING_COLUMNS)}
FROM ({HOURLY_FLIGHT_METRICS}) JOIN ({WEATHER_FEATURES}) USING (airport_code, hour_ts)
WHERE avg_arr_delay IS NOT NULL QUALIFY delay_rank <= 10
"""

DISRUPTION_BY_CONDITION = f"""
SELECT weather_condition, count(*) AS n_hours, {expand_template("avg(@) AS @", _METRICS)},
       avg(disruption_index) AS avg_index
FROM (
    SELECT *, unnest(['fog', 'rain', 'snow', 'thunder', 'high_wind', 'none']) AS weather_condition,
           unnest([is_fog > 0, is_rain > 0, is_snow > 0, is_thunder > 0, is_windy,
                   is_fog + is_rain + is_snow + is_thunder = 0 AND NOT is_windy]) AS applies
    FROM (
        SELECT *, coalesce(round(wind_speed_ms, 6) > 15, false) AS is_windy
        FROM ({WEATHER_AND_DISRUPTION})
    )
) WHERE applies GROUP BY weather_condition
"""

DISRUPTION_BY_WEATHER_EVENT = f"""
WITH bad AS (
    SELECT icao, hour_ts, lag(hour_ts) OVER (PARTITION BY icao ORDER BY hour_ts) AS previous
    FROM ({HOURLY_WEATHER})
    WHERE is_fog > 0 OR is_snow > 0 OR is_thunder > 0 OR round(wind_speed_ms, 6) > 15
),
spells AS (
    SELECT icao, hour_ts, max(if(previous = hour_ts - INTERVAL 1 HOUR, NULL, hour_ts))
                          OVER (PARTITION BY icao ORDER BY hour_ts) AS first_hour
    FROM bad
)
SELECT icao, first_hour, max(s.hour_ts) AS last_hour, count(*) AS n_hours,
       count(d.hour_ts) AS n_flight_hours, avg(disruption_index) AS avg_index,
       max(disruption_index) AS max_index
FROM spells s
LEFT JOIN ({DISRUPTION}) d ON ltrim(icao, 'K') = airport_code AND s.hour_ts = d.hour_ts
GROUP BY icao, first_hour
"""

FEATURE_CORRELATIONS = f"""
SELECT feature_name, count(reading) AS n_rows, avg(reading) AS feature_mean,
       stddev_pop(reading) AS feature_std, {_CORRELATION}
FROM (SELECT unnest([{expand_template("'@'", FEATURES)}]) AS feature_name)
LEFT JOIN (
    SELECT disruption_index, unnest([{expand_template("'@'", FEATURES)}]) AS feature_name,
           unnest([{expand_template("@", FEATURES)}]) AS reading
    FROM ({TRAINING_TABLE})
) USING (feature_name) GROUP BY feature_name
"""

LEAD_LAG = f"""
WITH readings AS (
    SELECT ltrim(icao, 'K') AS airport_code, hour_ts, unnest([{expand_template("'@'", LAG_COLUMNS)}]) AS measure,
           unnest([{expand_template("@", LAG_COLUMNS)}]) AS reading
    FROM ({CLEAN_WEATHER})
),
shifted AS (
    SELECT airport_code, hour_ts + to_hours(offset_hours) AS hour_ts, offset_hours, disruption_index
    FROM (SELECT *, unnest(range(-12, 13))::INT AS offset_hours FROM ({DISRUPTION}))
),
pairs AS (
    SELECT * FROM shifted JOIN readings USING (airport_code, hour_ts)
    WHERE reading IS NOT NULL AND disruption_index IS NOT NULL
)
SELECT measure, offset_hours, count(reading) AS n_pairs, {_CORRELATION}
FROM (
    SELECT unnest([{expand_template("'@'", LAG_COLUMNS)}]) AS measure, k::INT AS offset_hours
    FROM range(-12, 13) offsets(k)
) LEFT JOIN pairs USING (measure, offset_hours) GROUP BY measure, offset_hours
"""
