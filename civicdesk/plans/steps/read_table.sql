SELECT * FROM stored_requests
