WITH counts AS (SELECT *, (month || '-01')::DATE AS first_day FROM monthly_counts)
SELECT c.borough, c.month, c.requests,
       coalesce(m.requests, 0) AS previous_month, coalesce(y.requests, 0) AS previous_year,
       (c.requests - m.requests) / m.requests * 100 AS percent_vs_month,
       (c.requests - y.requests) / y.requests * 100 AS percent_vs_year
FROM counts c
LEFT JOIN counts m ON m.borough = c.borough AND m.first_day = c.first_day - INTERVAL 1 MONTH
LEFT JOIN counts y ON y.borough = c.borough AND y.first_day = c.first_day - INTERVAL 12 MONTH
