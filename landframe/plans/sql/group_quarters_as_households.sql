-- Group-quarters residents as one-person households; ids shifted past every household id.
WITH m AS (SELECT (SELECT max(household_id) FROM households) AS hmax, (SELECT min(person_id) FROM group_quarters) AS pmin)
SELECT g.person_id, CAST(g.person_id - m.pmin + coalesce(m.hmax, 0) + 1 AS BIGINT) AS household_id, g.building_id,
       1 AS persons, CASE WHEN g.gq_code < 500 THEN 2 ELSE 3 END AS gq_type, g.age AS age_of_head,
       -9 AS workers, -9 AS children, -9 AS cars, -9 AS income
FROM group_quarters g CROSS JOIN m
