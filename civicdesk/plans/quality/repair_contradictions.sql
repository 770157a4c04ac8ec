WITH judged AS (
    SELECT *, resolution_action_updated_date IS NOT NULL AS is_resolved,
           (status <> 'Closed' AND closed_date IS NOT NULL AND is_resolved) IS TRUE AS closes,
           (status = 'Closed' AND closed_date IS NULL AND is_resolved) IS TRUE AS fills,
           (epoch_us(if(fills, resolved_at, closed_at)) - epoch_us(created_at)) / 1e6 / 86400 AS days
    FROM requests
)
SELECT agency, count(*) AS requests,
       count(*) FILTER (closes) AS statuses_repaired,
       count(*) FILTER (fills) AS dates_filled,
       count(*) FILTER (status <> 'Closed' AND NOT closes) AS non_closed,
       count(*) FILTER ((bad_resolution OR bad_closing) AND NOT closes AND NOT fills) AS still_contradictory,
       avg(days) FILTER (days >= 0) AS avg_days_to_close
FROM judged
GROUP BY agency
