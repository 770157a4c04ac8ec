SELECT r.unique_key, r.bbl, r.complaint_type, count(*) AS open_predecessors,
       first(p.unique_key ORDER BY p.created_at, p.unique_key) AS original_key
FROM problems r
JOIN problems p
  ON p.bbl = r.bbl AND p.complaint_type = r.complaint_type
 AND p.created_at < r.created_at AND coalesce(p.closed_at, 'infinity') > r.created_at
GROUP BY ALL
