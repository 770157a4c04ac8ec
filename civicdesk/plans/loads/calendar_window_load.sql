WITH winners AS (
    SELECT month, kind
    FROM first_load
    JOIN (VALUES ('calendar', TIMESTAMP '2024-10-01'), ('days', TIMESTAMP '2024-09-06')) w (kind, opens_at)
      ON created_at >= opens_at
    WHERE unique_key IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY kind, unique_key)
)
SELECT month,
       count(*) FILTER (kind = 'calendar') AS calendar_requests,
       count(*) FILTER (kind = 'days') AS day_window_requests
FROM winners
GROUP BY month
