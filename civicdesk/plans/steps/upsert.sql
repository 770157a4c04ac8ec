SELECT * EXCLUDE (seq, agency_name) FROM source_requests SEMI JOIN first_copies USING (seq)
UNION ALL
SELECT * FROM stored_requests ANTI JOIN source_requests USING (unique_key)
