WITH closings AS (
    SELECT DISTINCT unique_key, agency, created_at, closed_at, duration
    FROM pulled WHERE unique_key IS NOT NULL AND agency IS NOT NULL AND duration IS NOT NULL
)
SELECT agency, closed_at::DATE - back::INTEGER AS window_start,
       count(*) AS closings, avg(duration) AS avg_days_to_close
FROM closings, range(7) week (back)
GROUP BY ALL
