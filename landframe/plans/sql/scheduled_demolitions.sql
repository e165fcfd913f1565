-- Demolition log of 2030: occupants unplaced per removed building and whether its parcel empties.
WITH gone AS (SELECT building_id, parcel_id FROM buildings WHERE year_removed = 2030),
hh AS (SELECT building_id, count(*) AS n FROM households GROUP BY 1),
jb AS (SELECT building_id, count(DISTINCT job_id) AS n FROM jobs GROUP BY 1),
gq AS (SELECT building_id, count(*) AS n FROM group_quarters GROUP BY 1),
stay AS (SELECT DISTINCT parcel_id FROM buildings WHERE year_removed IS NULL OR year_removed <> 2030)
SELECT g.building_id, g.parcel_id, 2030 AS year_demo,
       CAST(coalesce(hh.n, 0) AS BIGINT) AS households_unplaced, CAST(coalesce(jb.n, 0) AS BIGINT) AS jobs_unplaced,
       CAST(coalesce(gq.n, 0) AS BIGINT) AS gq_unplaced, stay.parcel_id IS NULL AS parcel_emptied
FROM gone g LEFT JOIN hh ON g.building_id = hh.building_id LEFT JOIN jb ON g.building_id = jb.building_id
LEFT JOIN gq ON g.building_id = gq.building_id LEFT JOIN stay ON g.parcel_id = stay.parcel_id
