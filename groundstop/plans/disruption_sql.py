"""DuckDB reference queries for the disruption index jobs."""

from groundstop.plans.flights_sql import CARRIER_HOURS


def _hourly_index_sql(fit_predicate: str) -> str:
    """Build a query for each carrier's hourly index and fitted state.

    The index is fitted on complete hours matching `fit_predicate`. Repeatedly squaring the
    covariance matrix converges to the projection onto its leading eigenvector, and any
    non-zero row of that projection is a multiple of the eigenvector.
    """
    return f"""
WITH RECURSIVE hours AS (
    SELECT *, avg_arr_delay AS a, percent_cancelled AS b, percent_diverted AS c,
           a + b + c IS NOT NULL AS is_complete, is_complete AND {fit_predicate} AS in_fit
    FROM ({CARRIER_HOURS})
),
scales AS (
    SELECT op_unique_carrier, count(*) AS n_hours, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc,
           if(min(a) < max(a), stddev_pop(a), 0) AS sa,
           if(min(b) < max(b), stddev_pop(b), 0) AS sb,
           if(min(c) < max(c), stddev_pop(c), 0) AS sc
    FROM hours WHERE in_fit GROUP BY ALL
),
scores AS (
    SELECT *, coalesce((a - ma) / nullif(sa, 0), 0) AS x,
           coalesce((b - mb) / nullif(sb, 0), 0) AS y, coalesce((c - mc) / nullif(sc, 0), 0) AS z
    FROM hours LEFT JOIN scales USING (op_unique_carrier)
),
powers(op_unique_carrier, step, xx, xy, xz, yy, yz, zz) AS (
    SELECT op_unique_carrier, 0,
           avg(x * x), avg(x * y), avg(x * z), avg(y * y), avg(y * z), avg(z * z)
    FROM scores WHERE in_fit GROUP BY op_unique_carrier
    UNION ALL
    SELECT op_unique_carrier, step + 1,
           (xx * xx + xy * xy + xz * xz) / size, (xx * xy + xy * yy + xz * yz) / size,
           (xx * xz + xy * yz + xz * zz) / size, (xy * xy + yy * yy + yz * yz) / size,
           (xy * xz + yy * yz + yz * zz) / size, (xz * xz + yz * yz + zz * zz) / size
    FROM (SELECT *, greatest(pow(xx + yy + zz, 2), 1e-300) AS size FROM powers) WHERE step < 40
),
components AS (
    SELECT op_unique_carrier,
           CASE WHEN xx > 1e-24 THEN [xx / sqrt(xx), xy / sqrt(xx), xz / sqrt(xx)]
                WHEN yy > 1e-24 THEN [0, yy / sqrt(yy), yz / sqrt(yy)]
                ELSE [0, 0, sqrt(zz)] END AS loadings
    FROM powers WHERE step = 40
)
SELECT *, x * loadings[1] + y * loadings[2] + z * loadings[3] AS disruption_index
FROM scores LEFT JOIN components USING (op_unique_carrier)
"""


_ALL_CARRIERS = _hourly_index_sql("true")
_ONE_CARRIER = f"SELECT * FROM ({_ALL_CARRIERS}) WHERE op_unique_carrier = 'WN'"
_BASE_PERIOD = _hourly_index_sql("hour_ts < TIMESTAMP '2024-01-01'")

FROZEN_INDEX_HOURS = f"SELECT * FROM ({_BASE_PERIOD}) WHERE op_unique_carrier = 'WN'"

DISRUPTION = f"""
SELECT airport_code, hour_ts, avg_arr_delay, percent_cancelled, percent_diverted, disruption_index
FROM ({_ONE_CARRIER})
"""

STANDARDIZED_METRICS = f"""
SELECT airport_code, hour_ts, is_complete, x AS z_delay, y AS z_cancelled, z AS z_diverted
FROM ({_ONE_CARRIER})
"""

INDEX_LOADINGS = f"""
SELECT unnest(['avg_arr_delay', 'percent_cancelled', 'percent_diverted']) AS metric, n_hours,
       unnest([ma, mb, mc]) AS metric_mean, unnest([sa, sb, sc]) AS metric_std,
       unnest(loadings) AS loading, eigenvalue,
       eigenvalue / nullif(sign(sa) + sign(sb) + sign(sc), 0) AS explained_share
FROM (
    SELECT *, var_pop(disruption_index) OVER () AS eigenvalue
    FROM ({_ONE_CARRIER}) WHERE in_fit QUALIFY row_number() OVER () = 1
)
"""

FROZEN_INDEX = f"SELECT airport_code, hour_ts, in_fit, disruption_index FROM ({FROZEN_INDEX_HOURS})"

INDEX_PER_CARRIER = f"""
SELECT op_unique_carrier, airport_code, hour_ts, n_flights, disruption_index FROM ({_ALL_CARRIERS})
"""
