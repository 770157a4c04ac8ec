SELECT * EXCLUDE (seq, agency_name)
FROM source_requests
WHERE seq IN (SELECT min(seq) FROM first_load WHERE unique_key IS NOT NULL GROUP BY unique_key)
