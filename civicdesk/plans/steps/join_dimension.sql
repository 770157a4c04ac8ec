SELECT agency, unique_key, agency_name FROM requests
