SELECT * FROM stored_requests WHERE status <> 'Closed'
