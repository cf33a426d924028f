"""DuckDB SQL equivalents of the history reports."""

from groundstop.plans.weather_sql import strict_timestamp_sql

_PARSED_HISTORY = f"""
SELECT line_no, {strict_timestamp_sql("scored_hour", " ")} AS hour_ts, airport_code,
       if(isfinite(old_prediction), old_prediction, NULL) AS old_prediction,
       if(isfinite(old_score), old_score, NULL) AS old_score
FROM score_history
"""

HISTORY_REPORT = f"""
SELECT 'airport' AS section, airport_code AS item, count(old_score) AS n_scores,
       avg(old_score) AS avg_score,
       (row_number() OVER (ORDER BY round(avg(old_score), 6) NULLS LAST, airport_code))::INT
           AS sort_order
FROM ({_PARSED_HISTORY}) WHERE airport_code IS NOT NULL GROUP BY airport_code
UNION ALL
SELECT 'hour', item, count(old_score), avg(old_score), (row_number() OVER (ORDER BY item))::INT
FROM (SELECT strftime(hour_ts, '%H') AS item, old_score FROM ({_PARSED_HISTORY}))
WHERE item IS NOT NULL GROUP BY item
"""

HISTORY_AIRPORTS = f"""
SELECT airport_code, (row_number() OVER (ORDER BY airport_code))::INT AS sort_order,
       count(*) AS n_rows, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour
FROM ({_PARSED_HISTORY}) WHERE airport_code IS NOT NULL GROUP BY airport_code
"""

HISTORY_PREVIEW = f"""
SELECT line_no, (row_number() OVER (ORDER BY line_no))::INT AS row_no, hour_ts, airport_code,
       old_prediction, old_score, hour(hour_ts)::INT AS plot_hour
FROM ({_PARSED_HISTORY}) QUALIFY row_no <= 1000
"""

SEVERITY_BANDS = f"""
SELECT line_no, airport_code,
       if(old_prediction IS NULL, NULL, least(greatest(old_prediction * 10 + 20, 0), 100)) AS score,
       CASE WHEN old_prediction < 1 THEN 'smooth' WHEN old_prediction < 5 THEN 'moderate'
            WHEN old_prediction >= 5 THEN 'severe' END AS band,
       old_prediction < -2 OR old_prediction > 8 AS was_clipped
FROM ({_PARSED_HISTORY})
"""

AIRPORT_HOUR_PROFILE = f"""
WITH used AS (
    SELECT airport_code, hour(hour_ts)::INT AS hour_of_day, old_score FROM ({_PARSED_HISTORY})
    WHERE airport_code IS NOT NULL AND hour_ts IS NOT NULL AND old_score IS NOT NULL
),
cells AS (
    SELECT airport_code, hour_of_day, count(*) AS n_scores, avg(old_score) AS avg_score
    FROM used GROUP BY ALL
),
airports AS (SELECT airport_code, avg(old_score) AS airport_avg_score FROM used GROUP BY ALL),
hours AS (SELECT hour_of_day, avg(old_score) AS hour_avg_score FROM used GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY airport_code
                              ORDER BY round(avg_score, 6) DESC, hour_of_day))::INT AS risk_rank
FROM cells JOIN airports USING (airport_code) JOIN hours USING (hour_of_day)
"""
