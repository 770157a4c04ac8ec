SELECT agency_name, count(*) AS count,
       quantile_cont(duration, 0.025::DOUBLE) AS lower_days,
       quantile_cont(duration, 0.5::DOUBLE) AS median_days,
       quantile_cont(duration, 0.975::DOUBLE) AS upper_days
FROM requests
WHERE agency_name IS NOT NULL AND duration IS NOT NULL
GROUP BY agency_name
