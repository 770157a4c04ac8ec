SELECT agency, count(*) FILTER (status <> 'Closed') / count(*) * 100 AS percent_non_closed
FROM stored_requests
GROUP BY agency
