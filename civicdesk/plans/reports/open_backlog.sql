SELECT agency_name, status, count(*) AS count,
       arg_min(agency_total, agency) AS total_count_by_agency,
       count(*) / arg_min(agency_total, agency) * 100 AS percent_of_total_count
FROM requests
WHERE status <> 'Closed'
GROUP BY ALL
