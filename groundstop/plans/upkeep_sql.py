"""DuckDB reference queries for the maintenance jobs, computed in full rather than incrementally."""

from groundstop.plans.flights_sql import SCHEDULED_FLIGHTS
from groundstop.plans.weather_sql import RECEIVED_REPORTS, WEATHER_FEATURES

REFRESHED_FEATURES = f"""
SELECT * FROM ({WEATHER_FEATURES})
JOIN (
    SELECT icao, date_trunc('hour', observed_at) AS hour_ts,
           min(year(received_at))::INT AS first_batch
    FROM ({RECEIVED_REPORTS}) GROUP BY ALL
) USING (icao, hour_ts)
"""

FLIGHT_MONTHS = f"""
SELECT coalesce(strftime(hour_ts, '%Y-%m'), 'invalid') AS flight_month, count(*) AS n_flights,
       count(DISTINCT source_file) AS n_files, count(DISTINCT origin) AS n_origins,
       count(*) FILTER (cancelled = 1) AS n_cancelled
FROM ({SCHEDULED_FLIGHTS}) WHERE is_target AND op_unique_carrier = 'WN' GROUP BY ALL
"""

COMPLETENESS_WITHOUT_LATE_FILES = f"""
WITH arrivals AS (
    SELECT 'weather' AS feed, icao, date_trunc('hour', observed_at) AS hour_ts, received_at
    FROM ({RECEIVED_REPORTS})
    UNION ALL
    SELECT 'flights', origin, hour_ts, received_at
    FROM ({SCHEDULED_FLIGHTS}) WHERE is_target AND op_unique_carrier = 'WN'
),
judged AS (
    SELECT *, received_at < hour_ts + to_hours(wait_hours) AS in_time
    FROM (SELECT *, unnest([1, 2, 3, 6, 12, 24, 48, 72, 168, 672]) AS wait_hours FROM arrivals)
    WHERE hour_ts IS NOT NULL
)
SELECT feed, wait_hours, count(*) AS n_rows, count(*) FILTER (in_time) AS n_rows_in_time,
       count(DISTINCT (icao, hour_ts)) AS n_hours,
       n_hours - count(DISTINCT (icao, hour_ts)) FILTER (NOT in_time) AS n_hours_complete
FROM judged GROUP BY feed, wait_hours
"""
