WITH cut AS (
    SELECT least(quantile_cont(duration, 0.9999::DOUBLE), max(duration)) AS percentile_days,
           count(duration) AS durations
    FROM requests
)
SELECT *, (SELECT count(*) FROM requests WHERE duration < percentile_days) AS below FROM cut
