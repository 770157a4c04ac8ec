WITH RECURSIVE dense AS (
    SELECT floor(latitude * 500)::BIGINT AS cell_y, floor(longitude * 500)::BIGINT AS cell_x, count(*) AS requests
    FROM stored_requests
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    GROUP BY cell_y, cell_x
    QUALIFY count(*) >= avg(count(*)) OVER ()
),
touching AS (
    SELECT a.cell_y AS y, a.cell_x AS x, b.cell_y AS next_y, b.cell_x AS next_x
    FROM dense a JOIN dense b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
),
reachable (cell_y, cell_x, origin) AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] FROM dense
    UNION
    SELECT next_y, next_x, origin FROM reachable JOIN touching ON y = cell_y AND x = cell_x
    WHERE origin < [next_y, next_x]
)
SELECT cell_y, cell_x, requests, lowest[1] AS region_y, lowest[2] AS region_x,
       count(*) OVER region AS region_cells, (sum(requests) OVER region)::BIGINT AS region_requests
FROM dense
JOIN (SELECT cell_y, cell_x, min(origin) AS lowest FROM reachable GROUP BY ALL) USING (cell_y, cell_x)
WINDOW region AS (PARTITION BY lowest)
