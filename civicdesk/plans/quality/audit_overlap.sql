SELECT agency, status, count(*) AS requests,
       count(*) FILTER (bad_resolution AND bad_closing) AS both_audits,
       count(*) FILTER (bad_resolution AND NOT bad_closing) AS resolution_only,
       count(*) FILTER (NOT bad_resolution AND bad_closing) AS closed_date_only,
       count(*) FILTER (NOT bad_resolution AND NOT bad_closing) AS consistent,
       count(resolution_action_updated_date) FILTER (resolution_description IS NULL) AS dated_without_description
FROM requests
WHERE status IS NOT NULL
GROUP BY ALL
