WITH RECURSIVE uses AS (
    SELECT DISTINCT bbl, borough, trim(regexp_replace(
        translate(incident_address, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        ' +', ' ', 'g'), ' ') AS address
    FROM stored_requests WHERE bbl IS NOT NULL
),
links AS (
    SELECT DISTINCT a.bbl AS here, b.bbl AS there
    FROM uses a JOIN uses b USING (borough, address) WHERE address <> ''
),
reachable (bbl, origin) AS (
    SELECT bbl, bbl FROM uses
    UNION
    SELECT there, origin FROM reachable JOIN links ON here = bbl WHERE origin < there
)
SELECT bbl, site_id, count(*) OVER site AS site_lots, (sum(n) OVER site)::BIGINT AS site_requests
FROM (SELECT bbl, min(origin) AS site_id FROM reachable GROUP BY bbl)
JOIN (SELECT bbl, count(*) AS n FROM stored_requests GROUP BY bbl) USING (bbl)
WINDOW site AS (PARTITION BY site_id)
