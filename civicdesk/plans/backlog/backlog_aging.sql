WITH aged AS (
    SELECT agency, epoch(TIMESTAMP '2025-09-01' - created_at) / 86400 AS age,
           CASE WHEN age >= 365 THEN '365+' WHEN age >= 90 THEN '90-365' WHEN age >= 30 THEN '30-90'
                WHEN age >= 7 THEN '7-30' WHEN age >= 0 THEN '0-7' ELSE 'unknown' END AS age_band
    FROM requests WHERE status <> 'Closed'
)
SELECT agency, age_band, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY agency) AS share,
       avg(age) FILTER (age_band <> 'unknown') AS avg_age_days
FROM aged
GROUP BY agency, age_band
