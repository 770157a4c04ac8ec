SELECT agency, status, count(*) AS requests, agency_total AS total_count_by_agency FROM requests GROUP BY ALL
