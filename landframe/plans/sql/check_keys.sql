-- Findings: duplicate keys, orphan persons and buildings, empty households, dangling placements.
SELECT 'duplicate_person' AS "check", person_id AS id, CAST(count(*) AS BIGINT) AS n FROM persons GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_job', job_id, CAST(count(*) AS BIGINT) FROM jobs GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'orphan_person', person_id, CAST(1 AS BIGINT) FROM persons pe
WHERE NOT EXISTS (SELECT 1 FROM households h WHERE h.household_id = pe.household_id)
UNION ALL
SELECT 'empty_household', household_id, CAST(1 AS BIGINT) FROM households h
WHERE NOT EXISTS (SELECT 1 FROM persons pe WHERE pe.household_id = h.household_id)
UNION ALL
SELECT 'orphan_building', building_id, CAST(1 AS BIGINT) FROM buildings b
WHERE NOT EXISTS (SELECT 1 FROM parcels p WHERE p.parcel_id = b.parcel_id)
UNION ALL
SELECT 'dangling_household', household_id, CAST(1 AS BIGINT) FROM households h
WHERE h.building_id IS NOT NULL AND h.building_id <> -1 AND NOT EXISTS (SELECT 1 FROM buildings b WHERE b.building_id = h.building_id)
UNION ALL
SELECT DISTINCT 'dangling_job', job_id, CAST(1 AS BIGINT) FROM jobs j
WHERE j.building_id IS NOT NULL AND j.building_id <> -1 AND NOT EXISTS (SELECT 1 FROM buildings b WHERE b.building_id = j.building_id)
