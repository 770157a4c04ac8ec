WITH states AS (
    SELECT as_of, agency, status, closed_date
    FROM (FROM sightings UNION ALL BY NAME FROM stored_requests)
    JOIN generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) ends (as_of)
      ON pulled_at IS NULL OR pulled_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, unique_key ORDER BY pulled_at DESC NULLS LAST) = 1
)
SELECT as_of, agency, status, count(*) AS requests, count(closed_date) AS with_closed_date
FROM states
GROUP BY ALL
