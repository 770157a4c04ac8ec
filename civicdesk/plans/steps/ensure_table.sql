SELECT 'requests' AS table_name, count(*) AS table_rows FROM stored_requests
UNION ALL SELECT 'agencies', count(*) FROM stored_agencies
UNION ALL SELECT 'staging', 0
