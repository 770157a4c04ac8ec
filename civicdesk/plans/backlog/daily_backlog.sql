WITH spans AS (
    SELECT agency, created_at::DATE AS opens_on,
           CASE WHEN closed_at IS NOT NULL THEN greatest(closed_at, created_at)::DATE END AS closes_on
    FROM requests WHERE agency IS NOT NULL AND created_at IS NOT NULL
),
calendar AS (
    SELECT moment::DATE AS day FROM generate_series(DATE '2024-08-06', DATE '2025-08-31', INTERVAL 1 DAY) t (moment)
)
SELECT agency, day,
       count(*) FILTER (opens_on = day) AS opened,
       count(*) FILTER (closes_on = day) AS closed,
       count(*) FILTER (opens_on <= day AND (closes_on IS NULL OR closes_on > day)) AS open_at_end
FROM spans, calendar
GROUP BY ALL
