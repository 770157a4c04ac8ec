WITH winners AS (
    FROM served WHERE unique_key IS NOT NULL AND created_at < '2024-09-06'
    QUALIFY seq = min(seq) OVER (PARTITION BY unique_key)
)
SELECT month, count(*) AS fetched,
       count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action <> 'inserted') AS already_stored
FROM winners JOIN actions USING (seq)
GROUP BY month
