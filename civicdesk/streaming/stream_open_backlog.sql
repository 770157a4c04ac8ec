SELECT agency, status, a.agency_name, count(*) AS requests, agency_total,
       count(*) / agency_total * 100 AS percent_of_total
FROM (SELECT agency, status, count(*) OVER (PARTITION BY agency) AS agency_total FROM current_states)
LEFT JOIN stored_agencies a USING (agency)
WHERE status <> 'Closed'
GROUP BY agency, status, a.agency_name, agency_total
