SELECT *, row_number() OVER (ORDER BY unique_key) - 1 AS position
FROM stored_requests
ORDER BY unique_key
LIMIT 50000 OFFSET 0
