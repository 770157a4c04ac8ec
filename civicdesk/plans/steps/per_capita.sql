SELECT month, borough, requests, requests / coalesce(population, 1) AS requests_per_capita
FROM monthly_counts LEFT JOIN populations USING (borough)
