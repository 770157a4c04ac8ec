SELECT month, borough,
       (row_number() OVER (PARTITION BY month, borough ORDER BY count(*) DESC, complaint_type))::INTEGER AS place,
       complaint_type, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY month, borough) AS share
FROM requests
WHERE month IS NOT NULL AND complaint_type IS NOT NULL AND borough <> 'Unspecified'
GROUP BY month, borough, complaint_type
QUALIFY place <= 5
