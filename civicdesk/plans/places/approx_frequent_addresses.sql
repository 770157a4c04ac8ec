SELECT borough, incident_address, count(*) AS estimated_requests,
       (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM stored_requests
WHERE incident_address IS NOT NULL
GROUP BY borough, incident_address
QUALIFY count(*) * 1000 >= total_requests
