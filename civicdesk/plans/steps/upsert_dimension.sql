SELECT agency, agency_name
FROM (FROM source_requests SEMI JOIN first_copies USING (seq) UNION ALL BY NAME FROM stored_agencies)
WHERE agency IS NOT NULL
GROUP BY agency, agency_name
QUALIFY row_number() OVER (PARTITION BY agency ORDER BY min(seq) IS NULL, min(seq) DESC) = 1
