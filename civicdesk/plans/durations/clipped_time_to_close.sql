WITH RECURSIVE passes AS (
    SELECT 0 AS pass, agency, duration FROM requests WHERE agency IS NOT NULL AND duration IS NOT NULL
    UNION ALL
    SELECT pass + 1, agency, duration FROM passes WHERE pass < 10
    WINDOW peers AS (PARTITION BY agency)
    QUALIFY min(duration) OVER peers = max(duration) OVER peers
         OR abs(duration - avg(duration) OVER peers) <= 3 * stddev_samp(duration) OVER peers
),
summaries AS (
    SELECT pass, agency, count(*) AS kept, avg(duration) AS avg_days,
           stddev_samp(duration) AS std_days, max(duration) AS max_days
    FROM passes GROUP BY ALL
)
SELECT agency, (count(DISTINCT kept) OVER (PARTITION BY agency) - 1)::INTEGER AS rounds,
       kept, max(kept) OVER (PARTITION BY agency) - kept AS dropped, avg_days, std_days, max_days
FROM summaries
QUALIFY pass = 10
