SELECT s.* EXCLUDE (seq, agency_name), action
FROM source_requests s
JOIN actions a ON a.seq = s.seq
WHERE s.seq IN (FROM first_copies)
  AND (action <> 'inserted' OR s.seq IN (SELECT seq FROM served WHERE created_at >= '2024-09-06'))
