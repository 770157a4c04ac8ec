WITH names AS (
    SELECT agency, pulled_at, agency_name
    FROM sightings
    WHERE agency IS NOT NULL
    GROUP BY agency, pulled_at, agency_name
    QUALIFY row_number() OVER (PARTITION BY agency, pulled_at ORDER BY min(seq) DESC) = 1
),
states AS (FROM names UNION ALL SELECT agency, TIMESTAMP '0001-01-01', agency_name FROM stored_agencies)
SELECT n.agency, n.pulled_at, if(s.agency IS NULL, 'inserted', 'renamed') AS change,
       s.agency_name AS old_name, n.agency_name AS new_name
FROM names n
ASOF LEFT JOIN states s ON s.agency = n.agency AND s.pulled_at < n.pulled_at
WHERE s.agency IS NULL OR s.agency_name IS DISTINCT FROM n.agency_name
