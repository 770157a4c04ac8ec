SELECT * FROM stored_requests WHERE unique_key IN (SELECT unique_key FROM requests WHERE bad_resolution)
