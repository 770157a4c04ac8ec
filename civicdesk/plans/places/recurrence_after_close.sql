WITH closings AS (
    SELECT agency, complaint_type, (
        SELECT min(epoch(n.created_at - c.closed_at)) / 86400
        FROM problems n
        WHERE n.bbl = c.bbl AND n.complaint_type = c.complaint_type
          AND n.created_at > c.closed_at AND n.created_at <= c.closed_at + INTERVAL 30 DAY
    ) AS gap
    FROM problems c
    WHERE status = 'Closed' AND closed_at >= created_at
)
SELECT agency, complaint_type, count(*) AS closings, count(gap) AS recurred,
       count(gap) / count(*) AS recurrence_rate, avg(gap) AS avg_gap_days
FROM closings
GROUP BY ALL
