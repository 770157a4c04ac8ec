WITH fetched_rows AS (
    SELECT CASE WHEN unique_key IS NULL THEN 'keyless'
                WHEN seq > min(seq) OVER (PARTITION BY unique_key) THEN 'repeat'
                ELSE action END AS kind
    FROM next_load JOIN actions USING (seq)
),
counts AS (
    SELECT count(*) AS fetched,
           count(*) FILTER (kind = 'keyless') AS keyless,
           count(*) FILTER (kind = 'repeat') AS repeats,
           count(*) FILTER (kind = 'inserted') AS inserted,
           count(*) FILTER (kind = 'updated') AS changed,
           count(*) FILTER (kind = 'unchanged') AS unchanged
    FROM fetched_rows
)
SELECT *, inserted + (SELECT count(*) FROM stored_requests) AS stored_after FROM marks, counts
