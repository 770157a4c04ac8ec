WITH items AS (SELECT DISTINCT bbl, month, complaint_type FROM problems),
counted AS (SELECT *, count(*) OVER (PARTITION BY complaint_type) AS baskets FROM items)
SELECT a.complaint_type AS type_a, b.complaint_type AS type_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (bbl, month)) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted a
JOIN counted b ON b.bbl = a.bbl AND b.month = a.month AND a.complaint_type < b.complaint_type
GROUP BY type_a, type_b, baskets_a, baskets_b
HAVING count(*) >= 2
