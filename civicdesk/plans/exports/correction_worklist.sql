SELECT unique_key, agency, agency_name, status,
       bad_resolution AS resolution_mismatch, bad_closing AS closed_date_mismatch,
       resolution_description IS NOT NULL AS has_description
FROM requests
WHERE bad_resolution OR bad_closing
