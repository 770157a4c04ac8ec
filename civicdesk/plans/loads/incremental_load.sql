SELECT * EXCLUDE (seq, agency_name)
FROM source_requests
WHERE seq IN (SELECT min(seq) FROM next_load WHERE unique_key IS NOT NULL GROUP BY unique_key)
UNION ALL
SELECT * FROM stored_requests ANTI JOIN next_load USING (unique_key)
