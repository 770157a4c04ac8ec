SELECT created_at::DATE AS day, borough, count(DISTINCT unique_key) AS requests,
       count(DISTINCT unique_key) / coalesce(max(population), 1) AS requests_per_capita
FROM pulled LEFT JOIN populations USING (borough)
WHERE unique_key IS NOT NULL AND created_at IS NOT NULL AND borough <> 'Unspecified'
GROUP BY ALL
