WITH counts AS (
    SELECT strftime(first_day, '%Y-%m') AS month, day(last_day(first_day)) AS length, count(created_at) AS observed
    FROM generate_series(DATE '2024-09-01', DATE '2025-08-01', INTERVAL 1 MONTH) t (first_day)
    LEFT JOIN requests ON date_trunc('month', created_at) = first_day
    GROUP BY first_day
),
expectations AS (
    SELECT *, (sum(observed) OVER ())::DOUBLE AS n, n * length / 365 AS expected FROM counts QUALIFY n > 0
)
SELECT month, observed, expected,
       (observed - expected) ^ 2 * (1 / expected + 1 / (n - expected)) AS chi_square,
       chi_square > 3.841 AS significant,
       sum((observed - expected) ^ 2 / expected) OVER () AS overall_chi_square
FROM expectations
