"""DuckDB SQL equivalents of the flight jobs."""

from groundstop.plans.weather_sql import expand_template

_US_DATE = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M"
_ROW_STATUSES = ("other_carrier", "other_origin", "bad_date", "bad_time", "used")

SCHEDULED_FLIGHTS = f"""
WITH parsed AS (
    SELECT source_file, fl_date, op_unique_carrier, op_carrier_fl_num, origin, crs_dep_time,
           received_at,
           {expand_template("if(isfinite(@), @, NULL) AS @", ("arr_delay", "cancelled", "diverted"))},
           coalesce(origin IN (SELECT substr(icao, 2) FROM target_airports), false) AS is_target,
           CASE WHEN regexp_full_match(fl_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN try_strptime(fl_date, '%Y-%m-%d')
                WHEN regexp_full_match(fl_date, '{_US_DATE}')
                     THEN try_strptime(split_part(fl_date, ' ', 1), '%m/%d/%Y') END AS midnight,
           CASE WHEN crs_dep_time = 2400 THEN 2359
                WHEN crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60
                     THEN crs_dep_time END AS clock
    FROM flights
)
SELECT *, midnight + to_hours(clock // 100) + to_minutes(clock % 100) AS scheduled_at,
       midnight + to_hours(clock // 100) AS hour_ts,
       CASE WHEN midnight IS NULL THEN 'bad_date' WHEN clock IS NULL THEN 'bad_time'
            END AS reject_reason
FROM parsed
"""

SCHEDULE_TIMES = f"""
SELECT origin, fl_date, crs_dep_time, scheduled_at, hour_ts, reject_reason
FROM ({SCHEDULED_FLIGHTS})
"""

FILTERED_FLIGHTS = f"""
SELECT source_file, fl_date, op_unique_carrier, origin, crs_dep_time, arr_delay, cancelled, diverted
FROM ({SCHEDULED_FLIGHTS}) WHERE is_target AND op_unique_carrier = 'WN'
"""

ROW_COUNT_RECONCILIATION = f"""
SELECT source_file, count(*) AS n_rows, {expand_template("count(*) FILTER (fate = '@') AS n_@", _ROW_STATUSES)},
       count(*) FILTER (fate = 'used' AND arr_delay IS NULL) AS n_used_without_delay
FROM (
    SELECT *, CASE WHEN op_unique_carrier IS DISTINCT FROM 'WN' THEN 'other_carrier'
                   WHEN NOT is_target THEN 'other_origin'
                   ELSE coalesce(reject_reason, 'used') END AS fate
    FROM ({SCHEDULED_FLIGHTS})
) GROUP BY source_file
"""

DUPLICATE_FLIGHTS = f"""
SELECT op_unique_carrier, op_carrier_fl_num, origin, scheduled_at, count(*) AS n_rows,
       count(DISTINCT [arr_delay, cancelled, diverted]) > 1 AS is_conflicting,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({SCHEDULED_FLIGHTS})
WHERE is_target AND op_unique_carrier = 'WN'
      AND op_carrier_fl_num IS NOT NULL AND scheduled_at IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

CARRIER_HOURS = f"""
SELECT op_unique_carrier, origin AS airport_code, hour_ts, count(*) AS n_flights,
       avg(arr_delay) AS avg_arr_delay, avg(cancelled) AS percent_cancelled,
       avg(diverted) AS percent_diverted
FROM ({SCHEDULED_FLIGHTS})
WHERE is_target AND hour_ts IS NOT NULL AND op_unique_carrier IS NOT NULL GROUP BY ALL
"""

HOURLY_FLIGHT_METRICS = f"""
SELECT * EXCLUDE (op_unique_carrier) FROM ({CARRIER_HOURS}) WHERE op_unique_carrier = 'WN'
"""
