SELECT agency, borough,
       (row_number() OVER (PARTITION BY agency, borough ORDER BY created_at, unique_key))::INTEGER AS place,
       unique_key, status, complaint_type, epoch(TIMESTAMP '2025-09-01' - created_at) / 86400 AS age_days
FROM requests
WHERE status <> 'Closed' AND closed_date IS NULL AND created_at <= '2025-09-01'
QUALIFY place <= 10
