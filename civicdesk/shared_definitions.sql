WITH
-- Every valid date text in the tables, with the time it names.
moments AS (
    SELECT text, try_cast(text AS TIMESTAMP) AS moment
    FROM (
        SELECT DISTINCT unnest([created_date, closed_date, due_date, resolution_action_updated_date]) AS text
        FROM (FROM stored_requests UNION ALL BY NAME FROM source_requests UNION ALL BY NAME FROM pulled_requests)
    )
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
      AND text NOT LIKE '0000%'
),
-- The rows of the three request tables, with their dates parsed.
parsed AS (
    SELECT r.*, c.moment AS created_at, z.moment AS closed_at, d.moment AS due_at,
           a.moment AS resolved_at,
           strftime(c.moment, '%Y-%m') AS month,
           (epoch_us(z.moment) - epoch_us(c.moment)) / 1e6 / 86400 AS elapsed,
           CASE WHEN elapsed >= 0 THEN elapsed END AS duration
    FROM (
        SELECT 'stored' AS origin, * FROM stored_requests
        UNION ALL BY NAME SELECT 'served' AS origin, * FROM source_requests
        UNION ALL BY NAME SELECT 'pulled' AS origin, * FROM pulled_requests
    ) r
    LEFT JOIN moments c ON c.text = r.created_date
    LEFT JOIN moments z ON z.text = r.closed_date
    LEFT JOIN moments d ON d.text = r.due_date
    LEFT JOIN moments a ON a.text = r.resolution_action_updated_date
),
served AS (FROM parsed WHERE origin = 'served'),
pulled AS (FROM parsed WHERE origin = 'pulled'),
-- Stored requests with their agency's name and total, and the findings of both audits.
requests AS (
    SELECT p.* EXCLUDE (agency_name), a.agency_name,
           CASE WHEN p.agency IS NOT NULL THEN count(*) OVER (PARTITION BY p.agency)::DOUBLE END AS agency_total,
           (status = 'Closed' AND resolution_action_updated_date IS NULL)
               OR (status <> 'Closed' AND resolution_action_updated_date IS NOT NULL) AS bad_resolution,
           (status = 'Closed' AND closed_date IS NULL)
               OR (status <> 'Closed' AND closed_date IS NOT NULL) AS bad_closing
    FROM parsed p
    LEFT JOIN stored_agencies a ON a.agency = p.agency
    WHERE origin = 'stored'
),
marks AS (SELECT max(created_at) AS created_mark, max(resolved_at) AS resolution_mark FROM requests),
first_load AS (FROM served WHERE created_at BETWEEN '2024-09-06 00:00:00' AND '2025-10-01 23:59:59'),
since_marks AS (
    SELECT served.* FROM served, marks WHERE created_at >= created_mark OR resolved_at >= resolution_mark
),
next_load AS (
    FROM since_marks
    UNION ALL
    SELECT first_load.* FROM first_load, marks WHERE coalesce(created_mark, resolution_mark) IS NULL
),
first_copies AS (SELECT min(seq) AS seq FROM source_requests WHERE unique_key IS NOT NULL GROUP BY unique_key),
-- What upserting each source row would do to the store.
actions AS (
    SELECT s.seq,
           CASE WHEN t.unique_key IS NULL THEN 'inserted'
                WHEN s.content IS DISTINCT FROM t.content THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM (SELECT seq, unique_key, row(*COLUMNS(* EXCLUDE (seq, agency_name))) AS content FROM source_requests) s
    LEFT JOIN (SELECT unique_key, row(*COLUMNS(*)) AS content FROM stored_requests) t ON t.unique_key = s.unique_key
),
sightings AS (
    FROM pulled WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key, pulled_at ORDER BY seq) = 1
),
current_states AS (FROM sightings QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY unique_key)),
problems AS (FROM requests WHERE bbl IS NOT NULL AND complaint_type IS NOT NULL AND created_at IS NOT NULL),
monthly_counts AS (
    SELECT month, borough, count(*) AS requests
    FROM requests WHERE month IS NOT NULL AND borough <> 'Unspecified' GROUP BY ALL
),
populations (borough, population) AS (
    VALUES ('BRONX', 1419000), ('BROOKLYN', 2646000), ('MANHATTAN', 1628000),
           ('QUEENS', 2330000), ('STATEN ISLAND', 492734)
)
