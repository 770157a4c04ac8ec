SELECT grouping(month, borough, agency)::INTEGER AS level, month, borough, agency,
       count(*) AS requests, count(*) FILTER (status <> 'Closed') AS non_closed,
       count(DISTINCT bbl) AS lots, avg(duration) AS avg_days_to_close
FROM requests
GROUP BY CUBE (month, borough, agency)
HAVING count(*) > 0
