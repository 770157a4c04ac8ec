SELECT agency, agency_name, borough, count(*) AS requests,
       count(*) FILTER (status <> 'Closed') AS non_closed,
       count(*) / sum(count(*)) OVER (PARTITION BY agency) * 100 AS percent_of_agency
FROM requests
GROUP BY agency, agency_name, borough
