WITH rates AS (
    SELECT month, borough, population, coalesce(requests, 0) AS requests,
           coalesce(requests, 0) / population AS rate
    FROM (SELECT DISTINCT month FROM monthly_counts) m
    JOIN (SELECT DISTINCT borough FROM monthly_counts) b ON true
    LEFT JOIN monthly_counts USING (month, borough)
    LEFT JOIN populations USING (borough)
)
SELECT month,
       max(rate) FILTER (borough = 'BRONX') AS bronx,
       max(rate) FILTER (borough = 'BROOKLYN') AS brooklyn,
       max(rate) FILTER (borough = 'MANHATTAN') AS manhattan,
       max(rate) FILTER (borough = 'QUEENS') AS queens,
       max(rate) FILTER (borough = 'STATEN ISLAND') AS staten_island,
       coalesce(sum(requests) FILTER (population IS NULL), 0)::BIGINT AS unlisted_requests
FROM rates
GROUP BY month
ORDER BY month
