WITH cells AS (
    FROM (SELECT unique_key AS k, COLUMNS(* EXCLUDE (seq))::VARCHAR
          FROM (SELECT * REPLACE (latitude + 0 AS latitude, longitude + 0 AS longitude) FROM source_requests))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (k))))
),
differences AS (
    SELECT k AS unique_key, string_agg(name, ',' ORDER BY name) AS names
    FROM (SELECT k, name FROM (SELECT DISTINCT * FROM cells) GROUP BY ALL HAVING count(*) > 1)
    GROUP BY k
),
variants AS (
    SELECT unique_key, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (seq) FROM source_requests) GROUP BY unique_key
),
repeated AS (
    SELECT unique_key, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
    FROM source_requests GROUP BY unique_key HAVING count(*) > 1
)
SELECT r.unique_key, copies, variants, first_seq, last_seq, coalesce(names, '') AS differing_columns,
       EXISTS (
           FROM served later
           WHERE later.unique_key = r.unique_key AND later.seq > r.first_seq
             AND later.resolved_at > coalesce(kept.resolved_at, '-infinity')
       ) AS first_is_stale
FROM repeated r
JOIN variants v ON v.unique_key = r.unique_key
JOIN served kept ON kept.seq = r.first_seq
LEFT JOIN differences d ON d.unique_key = r.unique_key
