"""DuckDB reference queries for the expected final output of the streaming jobs."""

from groundstop.plans.disruption_sql import FROZEN_INDEX_HOURS
from groundstop.plans.flights_sql import HOURLY_FLIGHT_METRICS
from groundstop.plans.scoring_sql import SCENARIO_SCORES, scoring_query
from groundstop.plans.weather_sql import (
    FILLED_PER_AIRPORT,
    HOURLY_WEATHER,
    MEASURES,
    INTERACTION_TERMS,
    RECEIVED_REPORTS,
    expand_template,
    weather_features_sql,
    hourly_means_sql,
)

CLOSED_HOURS = hourly_means_sql(
    "received_at < date_trunc('hour', observed_at) + INTERVAL 3 HOUR"
)

LATEST_CONDITIONS = f"""
SELECT icao, count(*) AS n_reports, max(observed_at) AS last_observed_at,
       {expand_template("last(r.@ ORDER BY observed_at, r.@) FILTER (r.@ IS NOT NULL) AS @", MEASURES)}
FROM ({RECEIVED_REPORTS}) r WHERE observed_at IS NOT NULL GROUP BY icao
"""

METRICS_WITH_FROZEN_INDEX = f"""
SELECT airport_code, hour_ts, n_flights, avg_arr_delay, percent_cancelled, percent_diverted,
       disruption_index
FROM ({FROZEN_INDEX_HOURS})
"""

WEATHER_FLIGHT_PAIRS = f"""
SELECT * FROM (SELECT ltrim(icao, 'K') AS airport_code, * EXCLUDE (icao) FROM ({HOURLY_WEATHER}))
JOIN ({HOURLY_FLIGHT_METRICS}) USING (airport_code, hour_ts)
"""

_LATEST_FEATURES = f"""
SELECT *, {INTERACTION_TERMS} FROM ({weather_features_sql(FILLED_PER_AIRPORT)})
QUALIFY hour_ts = max(hour_ts) OVER (PARTITION BY icao)
"""

AIRPORT_NOWCAST = f"""
SELECT icao, hour_ts, airport_code, wind_speed_ms_lag3, wind_speed_ms_roll12,
       raw_prediction, score, band
FROM ({scoring_query(_LATEST_FEATURES)})
"""

SCENARIO_RESPONSES = f"""
SELECT scenario_id, scenarios.airport_code, received_at, raw_prediction, score, band
FROM scenarios JOIN ({SCENARIO_SCORES}) USING (scenario_id)
"""
