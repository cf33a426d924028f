"""DuckDB SQL equivalents of the ingestion jobs."""

STATION_LIST = """
SELECT *, usaf || wban AS station_id
FROM (
    SELECT line_no, usaf, repeat('0', greatest(5 - length(wban), 0)) || wban AS wban,
           icao, station_name
    FROM stations WHERE icao IN (SELECT icao FROM target_airports)
)
"""

FETCH_MANIFEST = f"""
SELECT *, (row_number() OVER (PARTITION BY icao, data_year ORDER BY line_no))::INT AS attempt_no,
       remote_path IN (SELECT remote_path FROM remote_files) AS is_available
FROM (
    SELECT *, data_year || '/' || station_id || '.csv' AS remote_path,
           icao || '_' || data_year || '.csv' AS target_file
    FROM (
        SELECT line_no, unnest([2022, 2023, 2024]) AS data_year, icao, station_id
        FROM ({STATION_LIST}) WHERE station_id IS NOT NULL
    )
)
"""

INGESTION_PLAN = f"""
SELECT target_file, icao, data_year, station_id, remote_path
FROM ({FETCH_MANIFEST})
WHERE is_available AND target_file NOT IN (SELECT source_file FROM observations)
QUALIFY attempt_no = min(attempt_no) OVER (PARTITION BY target_file)
"""

INGESTION_STATUS = f"""
WITH wanted AS (SELECT icao, unnest([2022, 2023, 2024]) AS data_year FROM target_airports),
supply AS (
    SELECT icao, data_year, count(DISTINCT station_id) AS n_stations,
           count(DISTINCT station_id) FILTER (is_available) AS n_available
    FROM wanted LEFT JOIN ({FETCH_MANIFEST}) USING (icao, data_year) GROUP BY ALL
),
landed AS (SELECT source_file, count(*) AS n FROM observations GROUP BY ALL)
SELECT icao, data_year, coalesce(n, 0) AS n_reports, n_stations, n_available,
       CASE WHEN n > 0 THEN 'landed' WHEN n_available > 0 THEN 'pending'
            WHEN n_stations > 0 THEN 'no_file' ELSE 'no_station' END AS status
FROM supply LEFT JOIN landed ON source_file = icao || '_' || data_year || '.csv'
"""

DOWNLOAD_LOG = f"""
WITH requests AS (
    SELECT target_file, remote_path,
           row_number() OVER (PARTITION BY target_file ORDER BY min(attempt_no)) AS turn
    FROM ({FETCH_MANIFEST})
    WHERE is_available AND target_file NOT IN (SELECT source_file FROM observations)
    GROUP BY target_file, remote_path
),
made AS (
    SELECT *, http_status IS NOT DISTINCT FROM 200 AS is_ok
    FROM requests LEFT JOIN remote_responses USING (remote_path)
    QUALIFY turn <= coalesce(min(turn) FILTER (is_ok) OVER (PARTITION BY target_file), turn)
)
SELECT target_file, if(bool_or(is_ok), 'downloaded', 'failed') AS outcome,
       count(*)::INT AS n_attempts, max(remote_path) FILTER (is_ok) AS remote_path,
       max(octet_length(file_bytes)) FILTER (is_ok) AS size_bytes,
       arg_max(remote_path || ': ' || coalesce('HTTP ' || http_status, 'no answer'), turn)
           FILTER (NOT is_ok) AS last_error
FROM made GROUP BY target_file
"""

LANDED_FILES = """
SELECT file_name, if(received_at < TIMESTAMP '2024-01-01', 'skipped', 'landed') AS outcome,
       octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
FROM weather_files WHERE ends_with(file_name, '.csv')
"""
