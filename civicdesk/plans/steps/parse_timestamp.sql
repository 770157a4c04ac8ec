SELECT unique_key, created_at, closed_at, due_at, resolved_at FROM requests
