SELECT *, non_closed / total * 100 AS percent_non_closed,
       (rank() OVER (ORDER BY non_closed DESC))::INTEGER AS backlog_rank
FROM (
    SELECT agency, agency_name, count(*) AS total,
           count(*) FILTER (status <> 'Closed') AS non_closed,
           count(*) FILTER (status = 'Open') AS open_requests,
           count(*) FILTER (status = 'Unspecified') AS unspecified_requests
    FROM requests WHERE agency IS NOT NULL GROUP BY ALL
)
