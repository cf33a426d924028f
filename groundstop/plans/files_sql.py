"""DuckDB SQL equivalents of the file jobs that do not parse file contents."""

DUPLICATE_DELIVERIES = """
SELECT kind, file_name, received_at, first(file_name) OVER copies AS original_name,
       first(received_at) OVER copies AS original_received_at,
       octet_length(file_bytes) AS size_bytes
FROM (
    SELECT 'weather' AS kind, * FROM weather_files WHERE file_name GLOB '*.csv'
    UNION ALL
    SELECT 'flights', * FROM flight_archives WHERE file_name GLOB 'T_ONTIME_REPORTING_*.zip'
) WHERE octet_length(file_bytes) > 0
WINDOW copies AS (PARTITION BY kind, file_bytes ORDER BY received_at, file_name)
QUALIFY file_name <> original_name
"""
