"""DuckDB reference queries for the training jobs that do not require a fitted tree model."""

from groundstop.plans.disruption_sql import DISRUPTION
from groundstop.plans.weather_sql import FEATURES, WEATHER_FEATURES, expand_template

_REQUIRED_COLUMNS = (
    *FEATURES,
    "avg_arr_delay",
    "percent_cancelled",
    "percent_diverted",
    "disruption_index",
)

_LABELLED_HOURS = f"""
SELECT *, (dense_rank() OVER (ORDER BY airport_code) - 1)::INT AS airport_index
FROM ({WEATHER_FEATURES}) JOIN ({DISRUPTION}) USING (airport_code, hour_ts)
"""

TRAINING_TABLE = f"""
SELECT airport_code, hour_ts, {expand_template("@", FEATURES)}, airport_index, disruption_index,
       if(row_number() OVER (ORDER BY airport_code, hour_ts) <= count(*) OVER () * 4 // 5,
          'train', 'test') AS split
FROM ({_LABELLED_HOURS}) WHERE {expand_template("@ IS NOT NULL", _REQUIRED_COLUMNS, " AND ")}
"""

AIRPORT_VOCABULARY = f"""
SELECT *, n_train = 0 AS unseen_in_training
FROM (
    SELECT airport_code, 'airport_' || airport_code AS feature_name, joined.airport_index,
           count(*) AS n_joined, count(*) FILTER (split = 'train') AS n_train,
           count(*) FILTER (split = 'test') AS n_test
    FROM ({_LABELLED_HOURS}) joined LEFT JOIN ({TRAINING_TABLE}) USING (airport_code, hour_ts)
    GROUP BY ALL
)
"""

TIME_SPLIT = f"""
SELECT airport_code, hour_ts, disruption_index,
       if(count(*) OVER (ORDER BY hour_ts) <= count(*) OVER () * 4 // 5, 'train', 'test') AS split
FROM ({TRAINING_TABLE})
"""

FEATURE_DRIFT = f"""
WITH readings AS (
    SELECT by_time.split, unnest({list(FEATURES)}) AS feature_name,
           unnest([{expand_template("@::DOUBLE", FEATURES)}]) AS reading
    FROM ({TRAINING_TABLE}) JOIN ({TIME_SPLIT}) by_time USING (airport_code, hour_ts)
),
train AS (
    SELECT feature_name, avg(reading) AS train_mean, stddev_pop(reading) AS spread,
           min(reading) AS low, max(reading) AS high
    FROM readings WHERE split = 'train' GROUP BY ALL
)
SELECT feature_name, train_mean, avg(reading) AS test_mean,
       if(low < high, (avg(reading) - train_mean) / spread, NULL) AS mean_shift, count(*) AS n_test,
       count(*) FILTER (reading < low - 1e-9 OR reading > high + 1e-9) AS n_outside
FROM readings JOIN train USING (feature_name) WHERE split = 'test'
GROUP BY feature_name, train_mean, spread, low, high
"""

REGRESSION_METRICS = """
sqrt(avg(pow(prediction - disruption_index, 2))) AS rmse,
CASE WHEN min(disruption_index) < max(disruption_index)
     THEN 1 - avg(pow(prediction - disruption_index, 2)) / var_pop(disruption_index) END AS r2
"""

BASELINE_METRICS = f"""
WITH guesses AS (
    SELECT split, disruption_index,
           avg(disruption_index) FILTER (split = 'train') OVER () AS overall,
           avg(disruption_index) FILTER (split = 'train') OVER (PARTITION BY hour) AS hourly,
           lag(disruption_index) OVER (PARTITION BY airport_code ORDER BY hour_ts) AS previous
    FROM ({TRAINING_TABLE})
),
predicted AS (
    SELECT disruption_index, unnest(['train_mean', 'hour_mean', 'previous_row']) AS baseline,
           unnest([overall, coalesce(hourly, overall), coalesce(previous, overall)]) AS prediction
    FROM guesses WHERE split = 'test'
)
SELECT baseline, count(disruption_index) AS n_test, {REGRESSION_METRICS}
FROM (SELECT unnest(['train_mean', 'hour_mean', 'previous_row']) AS baseline)
LEFT JOIN predicted USING (baseline) GROUP BY baseline
"""
