SELECT DISTINCT * EXCLUDE (seq, pulled_at, agency_name), pulled_at AS last_pulled_at
FROM pulled_requests WHERE seq IN (SELECT seq FROM current_states)
UNION ALL
SELECT *, NULL FROM stored_requests ANTI JOIN current_states USING (unique_key)
