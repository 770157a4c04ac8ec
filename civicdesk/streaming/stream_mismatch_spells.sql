WITH judged AS (
    SELECT unique_key, pulled_at, agency, status,
           ((status = 'Closed' AND closed_date IS NULL) OR (status <> 'Closed' AND closed_date IS NOT NULL)) IS TRUE AS bad
    FROM sightings
),
starts AS (
    FROM judged QUALIFY bad AND NOT lag(bad, 1, false) OVER (PARTITION BY unique_key ORDER BY pulled_at)
),
spans AS (
    SELECT s.*, e.pulled_at AS cleared_at
    FROM starts s
    ASOF LEFT JOIN (FROM judged WHERE NOT bad) e ON e.unique_key = s.unique_key AND s.pulled_at < e.pulled_at
)
SELECT s.unique_key, s.pulled_at AS raised_at, s.agency, s.status, count(*) AS sightings, s.cleared_at
FROM spans s
JOIN judged j
  ON j.unique_key = s.unique_key AND j.pulled_at >= s.pulled_at AND j.pulled_at < coalesce(s.cleared_at, 'infinity')
GROUP BY ALL
