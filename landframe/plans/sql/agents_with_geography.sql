-- Every jobs row with its building's parcel geography; -1 where the building or parcel is missing.
WITH pl AS (
    SELECT b.building_id, p.zone_id, p.city_id, p.school_id, p.nodeid_walk, p.nodeid_drv, p.large_area_id
    FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
)
SELECT j.job_id, j.building_id,
       CAST(CASE WHEN pl.building_id IS NULL THEN -1 ELSE pl.zone_id END AS INT) AS zone_id,
       CAST(CASE WHEN pl.building_id IS NULL THEN -1 ELSE pl.city_id END AS INT) AS city_id,
       CAST(CASE WHEN pl.building_id IS NULL THEN -1 ELSE pl.school_id END AS INT) AS school_id,
       CAST(CASE WHEN pl.building_id IS NULL THEN -1 ELSE pl.nodeid_walk END AS BIGINT) AS nodeid_walk,
       CAST(CASE WHEN pl.building_id IS NULL THEN -1 ELSE pl.nodeid_drv END AS BIGINT) AS nodeid_drv,
       CAST(CASE WHEN pl.building_id IS NULL THEN -1 ELSE pl.large_area_id END AS INT) AS large_area_parcel,
       CAST(coalesce(j.large_area_id, CASE WHEN pl.building_id IS NULL THEN -1 ELSE pl.large_area_id END, -1) AS INT) AS large_area_id_out
FROM jobs j LEFT JOIN pl ON j.building_id = pl.building_id
