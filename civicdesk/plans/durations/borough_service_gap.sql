WITH named AS (FROM requests WHERE agency_name IS NOT NULL),
compared AS (
    SELECT *, avg(duration) OVER (PARTITION BY agency_name, complaint_type) AS expected
    FROM named
    WHERE duration < (SELECT least(quantile_cont(duration, 0.9999::DOUBLE), max(duration)) FROM named)
      AND borough <> 'Unspecified'
)
SELECT agency_name, borough, count(*) AS requests, avg(duration) AS avg_days,
       avg(expected) AS expected_days, avg_days / nullif(expected_days, 0) AS wait_ratio
FROM compared
GROUP BY agency_name, borough
