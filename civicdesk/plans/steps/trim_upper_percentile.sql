SELECT unique_key, duration AS days
FROM requests
WHERE duration < (SELECT least(quantile_cont(duration, 0.9999::DOUBLE), max(duration)) FROM requests)
