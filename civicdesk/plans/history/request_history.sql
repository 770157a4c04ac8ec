WITH contents AS (
    SELECT DISTINCT seq, row(*COLUMNS(* EXCLUDE (seq, pulled_at))) AS content FROM pulled_requests
),
starts AS (
    FROM sightings JOIN contents USING (seq)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY unique_key ORDER BY pulled_at)
)
SELECT unique_key, (row_number() OVER in_order)::INTEGER AS version_no, pulled_at AS valid_from,
       lead(pulled_at) OVER in_order AS valid_to, seq, agency, status
FROM starts
WINDOW in_order AS (PARTITION BY unique_key ORDER BY pulled_at)
