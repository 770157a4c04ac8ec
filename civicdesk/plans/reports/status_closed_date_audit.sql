SELECT agency_name,
       if(status = 'Closed', 'Closed', 'Not Closed') AS status_closed,
       if(closed_date IS NULL, 'No Closed Date', 'Closed Date Present') AS closed_date_present,
       count(*) AS count,
       arg_min(agency_total, agency) AS total_count_by_agency,
       count(*) / arg_min(agency_total, agency) * 100 AS percent_of_total_count
FROM requests
WHERE bad_closing
GROUP BY ALL
