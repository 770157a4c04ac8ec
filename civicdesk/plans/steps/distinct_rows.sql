SELECT DISTINCT agency, agency_name FROM source_requests
