SELECT agency, avg(duration) AS mean, stddev_samp(duration) AS std, count(*) AS count
FROM requests
WHERE duration IS NOT NULL
GROUP BY agency
