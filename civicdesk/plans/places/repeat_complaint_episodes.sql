WITH starts AS (
    SELECT DISTINCT bbl, complaint_type, created_at AS started_at
    FROM problems p
    WHERE NOT EXISTS (
        FROM problems e
        WHERE e.bbl = p.bbl AND e.complaint_type = p.complaint_type
          AND e.created_at < p.created_at AND e.created_at >= p.created_at - INTERVAL 72 HOUR
    )
)
SELECT p.bbl, p.complaint_type, started_at, max(created_at) AS ended_at,
       count(*) AS requests, count(*) FILTER (status <> 'Closed') AS non_closed
FROM problems p
ASOF JOIN starts s ON s.bbl = p.bbl AND s.complaint_type = p.complaint_type AND s.started_at <= p.created_at
GROUP BY ALL
HAVING count(*) > 1
