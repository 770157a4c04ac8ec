SELECT open_data_channel_type AS channel, d::INTEGER AS weekday, h::INTEGER AS hour,
       count(*) FILTER (isodow(created_at) = d AND hour(created_at) = h) AS requests,
       count(*) FILTER (isodow(created_at) = d AND hour(created_at) = h) / count(*) AS share
FROM requests, range(1, 8) weekdays (d), range(24) clock (h)
WHERE created_at IS NOT NULL
GROUP BY ALL
