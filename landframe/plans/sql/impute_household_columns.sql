-- Households with workers and children filled by their mode (smallest on a tie), area 0, building -1.
WITH m AS (
    SELECT (SELECT workers FROM households WHERE workers IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mw,
           (SELECT children FROM households WHERE children IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mc
)
SELECT household_id, CAST(coalesce(building_id, -1) AS BIGINT) AS building_id,
       CAST(coalesce(large_area_id, 0) AS INT) AS large_area_id, persons,
       CAST(coalesce(workers, m.mw) AS INT) AS workers, CAST(coalesce(children, m.mc) AS INT) AS children,
       cars, race_id, income, age_of_head, seed_id, blkgrp
FROM households CROSS JOIN m
