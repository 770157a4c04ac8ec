WITH observed AS (
    SELECT agency, coalesce(closed_at <= '2025-09-01', false) AS is_closing,
           (epoch_us(if(is_closing, closed_at, TIMESTAMP '2025-09-01')) - epoch_us(created_at)) // 86400000000 AS length
    FROM requests
    WHERE agency IS NOT NULL AND created_at <= '2025-09-01'
      AND (closed_at < created_at) IS NOT TRUE
      AND (status = 'Closed' AND closed_at IS NULL) IS NOT TRUE
),
steps AS (
    SELECT s.agency, s.days, count(*) AS at_risk, count(*) FILTER (is_closing AND length = s.days) AS closed
    FROM (SELECT DISTINCT agency, length AS days FROM observed WHERE is_closing) s
    JOIN observed o ON o.agency = s.agency AND o.length >= s.days
    GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY agency ORDER BY days) AS still_open FROM steps
