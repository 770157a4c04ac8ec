SELECT agency, status, count(*) AS requests FROM stored_requests GROUP BY ALL
