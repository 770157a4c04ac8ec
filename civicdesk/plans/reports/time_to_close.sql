WITH named AS (FROM requests WHERE agency_name IS NOT NULL)
SELECT agency_name,
       round_even(avg(duration) * 100, 0) / 100 AS avg_days_to_close,
       round_even(stddev_samp(duration) * 100, 0) / 100 AS std_days_to_close,
       count(*) AS count
FROM named
WHERE duration < (SELECT least(quantile_cont(duration, 0.9999::DOUBLE), max(duration)) FROM named)
GROUP BY agency_name
ORDER BY agency_name
