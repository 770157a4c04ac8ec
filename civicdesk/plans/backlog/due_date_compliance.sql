SELECT agency, strftime(due_at, '%Y-%m') AS due_month, count(*) AS due,
       count(*) FILTER (closed_at <= due_at) AS on_time,
       count(*) FILTER (closed_at > due_at) AS late,
       count(*) FILTER (closed_at IS NULL) AS not_closed,
       count(*) FILTER (closed_at <= due_at) / count(*) * 100 AS percent_on_time,
       avg(epoch(closed_at - due_at) / 86400) FILTER (closed_at > due_at) AS avg_days_late
FROM requests
WHERE due_at < '2025-09-01'
GROUP BY ALL
