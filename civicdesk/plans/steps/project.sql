SELECT * EXCLUDE (seq, agency_name) FROM source_requests
