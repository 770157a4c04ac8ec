WITH cut AS (
    SELECT least(quantile_cont(duration, 0.9999::DOUBLE), max(duration)) AS cut_days
    FROM requests WHERE agency_name IS NOT NULL
)
SELECT agency,
       CASE WHEN agency_name IS NULL THEN 'no_agency_name'
            WHEN created_date IS NULL OR closed_date IS NULL THEN 'missing_date'
            WHEN created_at IS NULL OR closed_at IS NULL THEN 'unparsable_date'
            WHEN closed_at < created_at THEN 'negative'
            WHEN duration >= cut_days THEN 'tail'
            ELSE 'kept' END AS outcome,
       count(*) AS requests, cut_days
FROM requests, cut
GROUP BY ALL
