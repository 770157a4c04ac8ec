WITH stretches AS (
    FROM sightings WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY unique_key ORDER BY pulled_at)
)
SELECT later.agency, earlier.status AS from_status, later.status AS to_status,
       count(*) AS moves, count(DISTINCT later.unique_key) AS requests,
       avg(epoch(later.pulled_at - earlier.pulled_at) / 86400) AS avg_wait_days
FROM stretches later
ASOF JOIN stretches earlier ON earlier.unique_key = later.unique_key AND earlier.pulled_at < later.pulled_at
GROUP BY ALL
