SELECT month, borough, coalesce(c.requests, 0) AS requests,
       coalesce(c.requests, 0) / coalesce(population, 1) AS requests_per_capita
FROM (SELECT DISTINCT month FROM monthly_counts) m
JOIN (SELECT DISTINCT borough FROM monthly_counts) b ON true
LEFT JOIN monthly_counts c USING (month, borough)
LEFT JOIN populations USING (borough)
ORDER BY month, borough
