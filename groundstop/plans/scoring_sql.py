"""DuckDB reference queries for the scoring jobs."""

from groundstop.plans.flights_sql import SCHEDULED_FLIGHTS
from groundstop.plans.training_sql import REGRESSION_METRICS, TRAINING_TABLE
from groundstop.plans.weather_sql import (
    FEATURES,
    LAG_COLUMNS,
    INTERACTION_TERMS,
    ROLLING_COLUMNS,
    WEATHER_FEATURES,
    expand_template,
)

_ALL_FEATURES = (*FEATURES, "wind_x_snow", "temp_x_rain", "vis_x_fog")
_INPUT_MEASURES = ("temp_c", "wind_speed_ms", "visibility_m", "precip_depth_mm")
_INPUT_FLAGS = ("is_snow", "is_thunder", "is_fog")


def _scenario_features_sql(scenarios: str) -> str:
    return f"""
SELECT *, {INTERACTION_TERMS}, {expand_template("@ AS @_lag1, @ AS @_lag3", LAG_COLUMNS)},
       {expand_template("@ AS @_roll6, @ AS @_roll12", ROLLING_COLUMNS)}
FROM (
    SELECT *, hour_of_day AS hour, month_of_year AS month, temp_c - 2 AS dew_point_c,
           if(is_fog = 1, 500, 30000)::DOUBLE AS ceiling_m,
           if(precip_depth_mm > 0 AND is_snow = 0, 1, 0)::DOUBLE AS is_rain
    FROM (
        SELECT * REPLACE ({expand_template("if(isfinite(@::DOUBLE), @::DOUBLE, NULL) AS @", _INPUT_MEASURES)},
                          {expand_template("if(@, 1, 0)::DOUBLE AS @", _INPUT_FLAGS)})
        FROM {scenarios}
    )
)
"""


def _model_input_ctes(source_query: str) -> str:
    """Build two CTEs: the source rows with row IDs, and their feature values in long format."""
    return f"""
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({source_query})),
inputs AS MATERIALIZED (
    SELECT row_id, feature_name,
           CASE feature_name {expand_template("WHEN '@' THEN @", _ALL_FEATURES, " ")}
                WHEN 'airport_' || airport_code THEN 1 ELSE 0 END AS reading
    FROM (
        SELECT *, unnest((SELECT list(feature_name) FROM model_features)) AS feature_name
        FROM numbered
    )
)
"""


def scoring_query(source_query: str) -> str:
    """Build a query that adds the saved model's prediction, score and band to `source_query`."""
    return f"""
WITH RECURSIVE {_model_input_ctes(source_query)},
walk(row_id, node_id) AS (
    SELECT row_id, unnest((SELECT list(node_id) FROM model_nodes WHERE is_root)) FROM numbered
    UNION ALL
    SELECT row_id, CASE WHEN reading IS NULL THEN missing_id
                        WHEN reading < threshold THEN below_id ELSE other_id END
    FROM walk JOIN model_nodes USING (node_id) JOIN inputs USING (row_id, feature_name)
    WHERE NOT is_leaf
),
sums AS (
    SELECT row_id, sum(leaf_value) AS raw_prediction,
           least(greatest((sum(leaf_value) + 2) / 10 * 100, 0), 100) AS score
    FROM walk JOIN model_nodes USING (node_id) WHERE is_leaf GROUP BY row_id
)
SELECT *, if(score < 30, 'smooth', if(score < 70, 'moderate', 'severe')) AS band
FROM numbered JOIN sums USING (row_id)
"""


def _range_check_sql(column: str, low: int, high: int) -> str:
    # Parquet statistics exclude NaN, so DuckDB may wrongly infer from them that BETWEEN is true.
    in_range = f"isfinite({column}::DOUBLE) AND {column} BETWEEN {low} AND {high}"
    return f"if({in_range}, NULL, '{column}')"


SCENARIO_VALIDATION = f"""
SELECT scenario_id, failed_columns = '' AS is_valid, failed_columns
FROM (
    SELECT scenario_id, concat_ws(',',
        if(airport_code IN (SELECT airport_code FROM score_history), NULL, 'airport_code'),
        {_range_check_sql("day_of_week", 0, 6)},
        {_range_check_sql("hour_of_day", 0, 23)},
        {expand_template("if(@ IS NULL, '@', NULL)", ("is_fog", "is_snow", "is_thunder"))},
        {_range_check_sql("month_of_year", 1, 12)},
        {_range_check_sql("precip_depth_mm", 0, 50)},
        {_range_check_sql("temp_c", -20, 45)},
        {_range_check_sql("visibility_m", 0, 16000)},
        {_range_check_sql("wind_speed_ms", 0, 35)}) AS failed_columns
    FROM scenarios
)
"""

SCENARIO_FEATURES = f"""
SELECT scenario_id, airport_code, {expand_template("@", _ALL_FEATURES)} FROM ({_scenario_features_sql("scenarios")})
"""

ALIGNED_FEATURES = f"""
WITH {_model_input_ctes(SCENARIO_FEATURES)}
SELECT scenario_id, list(reading ORDER BY feature_pos) AS features,
       bool_or(starts_with(feature_name, 'airport_') AND reading = 1) AS airport_known
FROM numbered JOIN inputs USING (row_id) JOIN model_features USING (feature_name)
GROUP BY scenario_id
"""

SCENARIO_SCORES = f"""
SELECT scenario_id, airport_code, raw_prediction, score, band FROM ({scoring_query(SCENARIO_FEATURES)})
"""

_GRID = """(
    SELECT airport_code, (cell // 32)::INT AS hour_of_day, cell // 4 % 8 * 5 AS wind_speed_ms,
           ['clear', 'snow', 'thunder', 'fog'][cell % 4 + 1] AS weather_kind,
           cell % 4 = 1 AS is_snow, cell % 4 = 2 AS is_thunder, cell % 4 = 3 AS is_fog,
           1 AS month_of_year, 2 AS day_of_week, 15 AS temp_c, 10000 AS visibility_m,
           0 AS precip_depth_mm
    FROM (
        SELECT airport_code, unnest(range(768)) AS cell
        FROM (SELECT DISTINCT airport_code FROM score_history WHERE airport_code IS NOT NULL)
    )
)"""

GRID_SCORES = f"""
SELECT airport_code, hour_of_day, wind_speed_ms::INT AS wind_speed_ms, weather_kind,
       raw_prediction, score, band
FROM ({scoring_query(_scenario_features_sql(_GRID))})
"""

WEATHER_HOUR_SCORES = f"""
SELECT icao, hour_ts, airport_code, raw_prediction, score, band
FROM ({scoring_query(f"SELECT *, {INTERACTION_TERMS} FROM ({WEATHER_FEATURES})")})
"""

_FEATURE_GROUPS = ("weather", "calendar", "lag", "rolling", "interaction", "airport")

EXPLAINED_SCORES = f"""
WITH RECURSIVE {_model_input_ctes(f"SELECT *, {INTERACTION_TERMS} FROM ({WEATHER_FEATURES})")},
walk(row_id, node_id, from_id, tested) AS (
    SELECT row_id, unnest((SELECT list(node_id) FROM model_nodes WHERE is_root)), NULL::BIGINT, ''
    FROM numbered
    UNION ALL
    SELECT row_id, CASE WHEN reading IS NULL THEN missing_id
                        WHEN reading < threshold THEN below_id ELSE other_id END,
           node_id, feature_name
    FROM walk JOIN model_nodes USING (node_id) JOIN inputs USING (row_id, feature_name)
    WHERE NOT is_leaf
),
visits AS MATERIALIZED (
    SELECT walk.*, leaf_value, sum(leaf_value) OVER (PARTITION BY row_id, tree_id) AS reached
    FROM walk JOIN model_nodes USING (node_id)
),
means AS MATERIALIZED (SELECT node_id, avg(reached) AS mean FROM visits GROUP BY node_id),
moves AS (
    SELECT row_id, leaf_value, here.mean - there.mean AS credit,
           CASE WHEN tested LIKE 'airport%' THEN 'airport' WHEN tested LIKE '%_lag_' THEN 'lag'
                WHEN tested LIKE '%_roll%' THEN 'rolling'
                WHEN contains(tested, '_x_') THEN 'interaction'
                WHEN tested IN ('hour', 'month', 'day_of_week') THEN 'calendar'
                ELSE 'weather' END AS kind
    FROM visits JOIN means here USING (node_id) LEFT JOIN means there ON there.node_id = from_id
)
SELECT icao, hour_ts, sum(leaf_value) AS raw_prediction, avg(sum(leaf_value)) OVER () AS base_value,
       {expand_template("coalesce(sum(credit) FILTER (kind = '@'), 0) AS @_part", _FEATURE_GROUPS)}
FROM numbered JOIN moves USING (row_id) GROUP BY icao, hour_ts
"""

# Convert local time to UTC by trying the offset in effect a day earlier, then a day later.
DEPARTURE_SCORES = f"""
WITH candidates AS (
    SELECT origin, scheduled_at, icao, tz_name,
           timezone('UTC', timezone(tz_name, scheduled_at - INTERVAL 1 DAY))
               + INTERVAL 1 DAY AS old,
           timezone('UTC', timezone(tz_name, scheduled_at + INTERVAL 1 DAY))
               - INTERVAL 1 DAY AS new
    FROM ({SCHEDULED_FLIGHTS})
    LEFT JOIN (FROM target_airports WHERE tz_name IN (SELECT name FROM pg_timezone_names()))
        ON substr(icao, 2) = origin
    WHERE is_target AND op_unique_carrier = 'WN' AND scheduled_at IS NOT NULL
),
departures AS (
    SELECT *, if(timezone(tz_name, timezone('UTC', old)) <> scheduled_at
                 AND timezone(tz_name, timezone('UTC', new)) = scheduled_at,
                 new, old) AS departs_utc
    FROM candidates
)
SELECT origin, scheduled_at, departs_utc, hour_ts AS weather_hour,
       date_diff('minute', hour_ts, departs_utc) AS age_minutes, score, band
FROM departures d ASOF LEFT JOIN ({WEATHER_HOUR_SCORES}) w
    ON d.icao = w.icao AND departs_utc - INTERVAL 1 HOUR >= hour_ts
"""

_SCORED_TRAINING_ROWS = f"""
SELECT airport_code, hour_ts, split, disruption_index, raw_prediction AS prediction, score, band
FROM ({TRAINING_TABLE}) JOIN ({WEATHER_HOUR_SCORES}) USING (airport_code, hour_ts)
"""

SAVED_MODEL_PREDICTIONS = f"""
SELECT airport_code, hour_ts, prediction AS raw_prediction,
       (prediction - lo) / if(hi = lo, 1, hi - lo) * 100 AS final_score_0_100
FROM (
    SELECT *, min(disruption_index) FILTER (split = 'train') OVER () AS lo,
           max(disruption_index) FILTER (split = 'train') OVER () AS hi
    FROM ({_SCORED_TRAINING_ROWS})
) WHERE split = 'test'
"""

SAVED_MODEL_METRICS = f"""
SELECT airport_code, count(*) AS n_rows, avg(prediction - disruption_index) AS bias, {REGRESSION_METRICS}
FROM (
    SELECT unnest([airport_code, '*']) AS airport_code, prediction, disruption_index
    FROM ({_SCORED_TRAINING_ROWS})
) GROUP BY airport_code
"""

BAND_CONFUSION = f"""
WITH pairs AS (
    SELECT actual_band, unnest(['smooth', 'moderate', 'severe']) AS predicted_band
    FROM (SELECT unnest(['smooth', 'moderate', 'severe']) AS actual_band)
),
hours AS (
    SELECT hour_ts, band AS predicted_band,
           CASE WHEN disruption_index < 1 THEN 'smooth' WHEN disruption_index < 5 THEN 'moderate'
                ELSE 'severe' END AS actual_band
    FROM ({_SCORED_TRAINING_ROWS})
)
SELECT *, n_hours / nullif(sum(n_hours) OVER (PARTITION BY actual_band), 0) AS share_of_actual
FROM (
    SELECT actual_band, predicted_band, count(hour_ts) AS n_hours
    FROM pairs LEFT JOIN hours USING (actual_band, predicted_band) GROUP BY ALL
)
"""

ALERT_THRESHOLDS = f"""
SELECT *, n_caught / nullif(n_alerts, 0) AS "precision", n_caught / nullif(n_disrupted, 0) AS recall
FROM (
    SELECT alert_from::INT AS alert_from, count(*) FILTER (score >= alert_from) AS n_alerts,
           count(*) FILTER (disruption_index >= 1) AS n_disrupted,
           count(*) FILTER (disruption_index >= 1 AND score >= alert_from) AS n_caught
    FROM range(0, 101, 5) thresholds(alert_from) LEFT JOIN ({_SCORED_TRAINING_ROWS}) ON true
    GROUP BY ALL
)
"""
