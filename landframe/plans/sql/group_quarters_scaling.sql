-- Per city (with residents or a 2021 row): group-quarters target, residents before and after.
-- Institutional residents only go where a city has no others, so a low target may be missed.
WITH g AS (
    SELECT city_id, count(*) AS n,
           count(*) FILTER (gq_code BETWEEN 101 AND 199 OR gq_code BETWEEN 501 AND 599 OR gq_code = 701) AS institutional
    FROM group_quarters WHERE city_id IS NOT NULL GROUP BY 1),
t AS (SELECT city_id, coalesce(sum(gq_population), 0) AS t FROM municipal_targets WHERE year = 2021 GROUP BY 1),
c AS (SELECT city_id FROM g UNION SELECT city_id FROM t)
SELECT c.city_id, CAST(coalesce(t.t, 0) AS BIGINT) AS target, CAST(coalesce(g.n, 0) AS BIGINT) AS before,
       CAST(CASE WHEN coalesce(g.n, 0) = 0 THEN 0
                 WHEN g.n = g.institutional THEN coalesce(t.t, 0)
                 ELSE greatest(coalesce(t.t, 0), g.institutional) END AS BIGINT) AS after
FROM c LEFT JOIN g ON c.city_id = g.city_id LEFT JOIN t ON c.city_id = t.city_id
