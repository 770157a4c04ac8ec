SELECT * FROM stored_requests WHERE created_date IS NOT NULL AND closed_date IS NOT NULL
