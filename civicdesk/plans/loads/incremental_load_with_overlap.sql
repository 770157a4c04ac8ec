WITH starts AS (
    SELECT max(created_at) FILTER (created_at <= '2025-10-01 23:59:59') - INTERVAL 30 DAY AS created_from,
           max(resolved_at) FILTER (resolved_at <= '2025-10-01 23:59:59') - INTERVAL 30 DAY AS resolved_from
    FROM requests
),
winners AS (
    SELECT unique_key, seq, status
    FROM served, starts
    WHERE unique_key IS NOT NULL
      AND (created_at >= created_from OR resolved_at >= resolved_from
           OR (coalesce(created_from, resolved_from) IS NULL AND created_at >= '2024-09-06'))
    QUALIFY seq = min(seq) OVER (PARTITION BY unique_key)
)
SELECT unique_key, seq, status, action FROM winners JOIN actions USING (seq) WHERE action <> 'unchanged'
