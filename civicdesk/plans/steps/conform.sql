SELECT * EXCLUDE (seq, pulled_at) FROM pulled_requests
