SELECT seq, unique_key,
       concat_ws(',',
           CASE WHEN unique_key IS NULL THEN 'missing_key' END,
           CASE WHEN unique_key IS NOT NULL AND seq > min(seq) OVER (PARTITION BY unique_key) THEN 'repeated_key' END,
           CASE WHEN created_at IS NULL THEN 'bad_created_date' END,
           CASE WHEN closed_date IS NOT NULL AND closed_at IS NULL THEN 'bad_closed_date' END,
           CASE WHEN resolution_action_updated_date IS NOT NULL AND resolved_at IS NULL THEN 'bad_resolution_date' END,
           CASE WHEN closed_at < created_at THEN 'closed_before_created' END,
           CASE WHEN a.agency IS NULL THEN 'unknown_agency' END
       ) AS failed_rules
FROM served s
LEFT JOIN stored_agencies a ON a.agency = s.agency
QUALIFY failed_rules <> ''
