SELECT *, CASE WHEN requests_per_capita IS NOT NULL
               THEN rank() OVER (PARTITION BY month ORDER BY requests_per_capita DESC NULLS LAST)
          END::INTEGER AS rate_rank
FROM (
    SELECT month, community_board, count(*) AS requests, population,
           CASE WHEN population > 0 THEN count(*) / population END AS requests_per_capita
    FROM requests LEFT JOIN board_populations USING (community_board)
    WHERE month IS NOT NULL AND community_board IS NOT NULL
    GROUP BY month, community_board, population
)
