WITH listed AS (
    SELECT unnest([month, 'all']) AS period, borough, requests
    FROM monthly_counts SEMI JOIN populations USING (borough)
),
counts AS (
    SELECT period, p.borough, sum(requests)::DOUBLE AS n,
           coalesce(sum(requests) FILTER (l.borough = p.borough), 0)::BIGINT AS observed,
           n * population / (SELECT sum(population) FROM populations) AS expected
    FROM listed l, populations p
    GROUP BY period, p.borough, population
)
SELECT period, borough, observed, expected,
       (observed - expected) ^ 2 * (1 / expected + 1 / (n - expected)) AS chi_square,
       chi_square > 3.841 AS significant,
       sum((observed - expected) ^ 2 / expected) OVER (PARTITION BY period) AS period_chi_square
FROM counts
