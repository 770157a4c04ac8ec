SELECT unique_key, agency, status, due_at, pulled_at AS last_pulled_at,
       epoch(clock - due_at) / 86400 AS days_overdue
FROM current_states, (SELECT max(pulled_at) AS clock FROM pulled_requests)
WHERE status <> 'Closed' AND due_at < clock
