WITH counts AS (
    SELECT 'resolution' AS audit, agency, count(*) FILTER (bad_resolution) AS mismatches, count(*) AS size
    FROM requests GROUP BY agency
    UNION ALL
    SELECT 'closed_date', agency, count(*) FILTER (bad_closing), count(*) FROM requests GROUP BY agency
),
shares AS (
    SELECT *, mismatches / sum(mismatches) OVER (PARTITION BY audit) AS share FROM counts WHERE mismatches > 0
)
SELECT audit, agency, mismatches, share,
       share / (size / (SELECT count(*) FROM requests)) AS lift,
       (row_number() OVER ranked)::INTEGER AS place,
       sum(share) OVER ranked AS cumulative_share
FROM shares
WINDOW ranked AS (PARTITION BY audit ORDER BY mismatches DESC, agency NULLS LAST)
