WITH winners AS (
    SELECT agency, agency_name
    FROM source_requests SEMI JOIN first_copies USING (seq)
    WHERE agency IS NOT NULL
    GROUP BY agency, agency_name
    QUALIFY row_number() OVER (PARTITION BY agency ORDER BY min(seq) DESC) = 1
)
SELECT coalesce(w.agency, s.agency) AS agency,
       if(w.agency IS NULL, s.agency_name, w.agency_name) AS agency_name,
       CASE WHEN s.agency IS NULL THEN 'inserted'
            WHEN w.agency IS NOT NULL AND w.agency_name IS DISTINCT FROM s.agency_name THEN 'renamed'
            ELSE 'unchanged' END AS change
FROM winners w FULL JOIN stored_agencies s ON s.agency = w.agency
