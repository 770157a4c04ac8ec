WITH pairs (determinant, dependent) AS (
    VALUES ('agency', 'agency_name'), ('descriptor', 'complaint_type'), ('incident_zip', 'city'),
           ('incident_zip', 'borough'), ('community_board', 'borough'), ('bbl', 'incident_address')
),
cells AS (
    FROM (SELECT * EXCLUDE (latitude, longitude) FROM source_requests)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (seq))))
),
counts AS (
    SELECT determinant, dependent, a.value AS cause, b.value AS effect, count(*) AS n
    FROM pairs
    JOIN cells a ON a.name = determinant
    JOIN cells b ON b.name = dependent AND b.seq = a.seq
    GROUP BY ALL
),
causes AS (
    SELECT determinant, dependent, cause, count(*) AS effects, sum(n) - max(n) AS minority
    FROM counts GROUP BY ALL
)
SELECT determinant, dependent, count(effects) AS determinant_values,
       count(*) FILTER (effects > 1) AS ambiguous_values,
       coalesce(sum(minority), 0)::BIGINT AS minority_rows,
       coalesce(max(effects) FILTER (cause IS NULL), 0) AS dependents_of_null
FROM pairs LEFT JOIN causes USING (determinant, dependent)
GROUP BY ALL
