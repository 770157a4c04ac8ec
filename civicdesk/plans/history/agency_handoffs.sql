WITH journeys AS (
    SELECT first(agency ORDER BY pulled_at) AS first_agency, last(agency ORDER BY pulled_at) AS last_agency,
           last(duration ORDER BY pulled_at) AS duration
    FROM sightings WHERE agency IS NOT NULL GROUP BY unique_key
)
SELECT first_agency, last_agency, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY first_agency) AS share,
       count(duration) AS closed, avg(duration) AS avg_days_to_close
FROM journeys
GROUP BY first_agency, last_agency
