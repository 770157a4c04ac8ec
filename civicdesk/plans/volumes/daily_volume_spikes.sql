WITH counts AS (
    SELECT complaint_type, created_at::DATE AS day, count(*) AS requests
    FROM requests WHERE complaint_type IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
),
baselines AS (
    SELECT c.complaint_type, c.day, c.requests,
           avg(coalesce(b.requests, 0)) AS baseline_mean, stddev_samp(coalesce(b.requests, 0)) AS baseline_std
    FROM (SELECT *, day - unnest(range(1, 29))::INTEGER AS earlier FROM counts) c
    LEFT JOIN counts b ON b.complaint_type = c.complaint_type AND b.day = c.earlier
    GROUP BY ALL
)
SELECT *, (requests - baseline_mean) / baseline_std AS z_score
FROM baselines
WHERE baseline_std > 0 AND z_score > 3 + 1e-12
