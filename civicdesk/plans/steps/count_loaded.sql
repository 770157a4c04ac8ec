SELECT count(*) AS fetched, count(*) - count(unique_key) AS keyless FROM first_load
