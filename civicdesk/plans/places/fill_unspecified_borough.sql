WITH placed AS (FROM stored_requests WHERE borough <> 'Unspecified'),
unplaced AS (FROM stored_requests ANTI JOIN placed USING (unique_key)),
ballots AS (
    SELECT u.unique_key, 'bbl' AS basis, p.borough FROM unplaced u JOIN placed p USING (bbl)
    UNION ALL
    SELECT u.unique_key, 'zip', p.borough FROM unplaced u JOIN placed p USING (incident_zip)
),
winners AS (
    SELECT unique_key, basis, borough AS filled_borough, count(*) AS votes,
           sum(count(*)) OVER (PARTITION BY unique_key, basis) AS voters
    FROM ballots
    GROUP BY unique_key, basis, borough
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY basis, count(*) DESC, borough) = 1
)
SELECT unique_key, coalesce(basis, 'none') AS basis, filled_borough,
       coalesce(votes, 0) AS votes, coalesce(voters, 0)::BIGINT AS voters
FROM unplaced LEFT JOIN winners USING (unique_key)
