WITH cells AS (
    FROM (SELECT s.* EXCLUDE (latitude, longitude) FROM (SELECT 1) LEFT JOIN source_requests s ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (seq))))
),
counts AS (SELECT column_name, value, count(seq) AS n FROM cells GROUP BY ALL)
SELECT column_name, sum(n)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(value) AS distinct_values,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM counts
GROUP BY column_name
