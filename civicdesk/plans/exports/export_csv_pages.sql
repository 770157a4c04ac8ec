SELECT nullif(unique_key, '') AS unique_key, place - place % 50000 AS page_offset, place % 50000 AS record_no,
       nullif(agency_name, '') AS agency_name, nullif(incident_zip, '') AS incident_zip,
       nullif(resolution_description, '') AS resolution_description
FROM (SELECT *, row_number() OVER (ORDER BY unique_key) - 1 AS place FROM requests)
