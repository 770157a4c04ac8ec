WITH staged AS (
    FROM next_load WHERE unique_key IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY unique_key)
),
names AS (
    FROM (
        SELECT agency, agency_name, min(seq) AS first_seen FROM staged GROUP BY ALL
        UNION ALL SELECT agency, agency_name, NULL FROM stored_agencies
    )
    QUALIFY row_number() OVER (PARTITION BY agency ORDER BY first_seen IS NULL, first_seen DESC) = 1
)
SELECT agency, agency_name, count(*)::DOUBLE AS total_count_by_agency
FROM (
    SELECT agency FROM staged
    UNION ALL SELECT agency FROM stored_requests ANTI JOIN staged USING (unique_key)
)
LEFT JOIN names USING (agency)
GROUP BY ALL
