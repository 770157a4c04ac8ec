SELECT * FROM source_requests UNION ALL SELECT * EXCLUDE (pulled_at) FROM pulled_requests
