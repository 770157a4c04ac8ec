SELECT agency, agency_name, count(*)::DOUBLE AS total_count_by_agency FROM requests GROUP BY ALL
