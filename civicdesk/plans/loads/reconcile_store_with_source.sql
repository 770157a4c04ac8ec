WITH source_cells AS (
    FROM (SELECT seq AS id, unique_key AS k, COLUMNS(* EXCLUDE (seq, agency_name))::VARCHAR
          FROM (SELECT * REPLACE (latitude + 0 AS latitude, longitude + 0 AS longitude) FROM source_requests))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id, k))))
),
stored_cells AS (
    FROM (SELECT unique_key AS k, COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (latitude + 0 AS latitude, longitude + 0 AS longitude) FROM stored_requests))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (k))))
),
differences AS (
    SELECT id AS seq, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM source_cells s JOIN stored_cells t USING (k, name)
    WHERE s.value IS DISTINCT FROM t.value
    GROUP BY id
)
SELECT unique_key,
       CASE action WHEN 'inserted' THEN 'only_in_source' ELSE 'changed' END AS difference,
       changed_columns,
       seq NOT IN (SELECT seq FROM since_marks) AS below_marks
FROM source_requests
JOIN first_copies USING (seq)
JOIN actions USING (seq)
LEFT JOIN differences USING (seq)
WHERE action <> 'unchanged'
UNION ALL
SELECT unique_key, 'only_in_store', NULL, NULL FROM stored_requests ANTI JOIN source_requests USING (unique_key)
