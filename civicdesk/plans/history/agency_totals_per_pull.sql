WITH states AS (
    SELECT agency, pulled_at, lead(pulled_at) OVER in_order AS replaced_at,
           lag(agency) OVER in_order AS old_agency, row_number() OVER in_order = 1 AS is_first
    FROM (FROM sightings UNION ALL BY NAME FROM stored_requests)
    WINDOW in_order AS (PARTITION BY unique_key ORDER BY pulled_at NULLS FIRST)
),
changes AS (
    SELECT pulled_at, agency, count(*) FILTER (is_gain) AS gained, count(*) FILTER (NOT is_gain) AS lost
    FROM (
        SELECT pulled_at, agency, true AS is_gain FROM states WHERE is_first OR agency IS DISTINCT FROM old_agency
        UNION ALL
        SELECT pulled_at, old_agency, false FROM states WHERE NOT is_first AND agency IS DISTINCT FROM old_agency
    )
    WHERE pulled_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM states s
    WHERE s.agency IS NOT DISTINCT FROM c.agency
      AND coalesce(s.pulled_at, '-infinity') <= c.pulled_at AND c.pulled_at < coalesce(s.replaced_at, 'infinity')
) AS total_after
FROM changes c
