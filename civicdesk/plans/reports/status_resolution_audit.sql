SELECT agency_name,
       if(status = 'Closed', 'Closed', 'Not Closed') AS status_closed,
       if(resolution_action_updated_date IS NULL, 'Unresolved', 'Resolved') AS resolved,
       count(*) AS count,
       arg_min(agency_total, agency) AS total_count_by_agency,
       count(*) / arg_min(agency_total, agency) * 100 AS percent_of_total_count
FROM requests
WHERE bad_resolution
GROUP BY ALL
