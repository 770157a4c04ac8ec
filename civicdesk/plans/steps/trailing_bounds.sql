SELECT TIMESTAMP '2024-09-06 00:00:00' AS window_start, TIMESTAMP '2025-10-01 23:59:59' AS window_end,
       count(*) FILTER (created_at < '2024-09-06 00:00:00') AS rows_before,
       (SELECT count(*) FROM first_load) AS rows_inside,
       count(*) FILTER (created_at > '2025-10-01 23:59:59') AS rows_after
FROM served
