-- Households fitted to 2021 control rows by inclusive bounds (-1 open); lowest rule wins.
WITH c AS (
    SELECT *, row_number() OVER (ORDER BY year, large_area_id, race_id, age_of_head_min, age_of_head_max, persons_min,
                                 persons_max, children_min, children_max, cars_min, cars_max, workers_min, workers_max,
                                 income_min, income_max, total_number_of_households) AS rule
    FROM (SELECT DISTINCT * FROM household_controls WHERE year = 2021)
), m AS (
    SELECT h.household_id, min(c.rule) AS rule
    FROM households h JOIN c ON h.large_area_id = c.large_area_id AND h.race_id = c.race_id
     AND (c.age_of_head_min = -1 OR h.age_of_head >= c.age_of_head_min) AND (c.age_of_head_max = -1 OR h.age_of_head <= c.age_of_head_max)
     AND (c.persons_min = -1 OR h.persons >= c.persons_min) AND (c.persons_max = -1 OR h.persons <= c.persons_max)
     AND (c.children_min = -1 OR h.children >= c.children_min) AND (c.children_max = -1 OR h.children <= c.children_max)
     AND (c.cars_min = -1 OR h.cars >= c.cars_min) AND (c.cars_max = -1 OR h.cars <= c.cars_max)
     AND (c.workers_min = -1 OR h.workers >= c.workers_min) AND (c.workers_max = -1 OR h.workers <= c.workers_max)
     AND (c.income_min = -1 OR h.income >= c.income_min) AND (c.income_max = -1 OR h.income <= c.income_max)
    GROUP BY 1
), n AS (SELECT rule, count(*) AS households FROM m GROUP BY 1)
SELECT c.large_area_id, c.race_id, c.age_of_head_min, c.age_of_head_max, c.persons_min, c.persons_max,
       c.children_min, c.children_max, c.cars_min, c.cars_max, c.workers_min, c.workers_max, c.income_min, c.income_max,
       c.total_number_of_households, CAST(coalesce(n.households, 0) AS BIGINT) AS households,
       CAST(c.total_number_of_households - coalesce(n.households, 0) AS BIGINT) AS gap
FROM c LEFT JOIN n ON c.rule = n.rule
