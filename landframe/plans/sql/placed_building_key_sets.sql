-- Per building: used by households and jobs, only one of them, or neither.
WITH hs AS (SELECT DISTINCT building_id FROM households), js AS (SELECT DISTINCT building_id FROM jobs)
SELECT b.building_id,
       CASE WHEN hs.building_id IS NOT NULL AND js.building_id IS NOT NULL THEN 'both'
            WHEN hs.building_id IS NOT NULL THEN 'households_only'
            WHEN js.building_id IS NOT NULL THEN 'jobs_only' ELSE 'none' END AS usage
FROM buildings b LEFT JOIN hs ON b.building_id = hs.building_id LEFT JOIN js ON b.building_id = js.building_id
