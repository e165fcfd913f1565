-- Per city: large area of its lowest parcel with one, placed households and distinct placed jobs.
WITH cla AS (
    SELECT city_id, arg_min(large_area_id, parcel_id) FILTER (WHERE large_area_id IS NOT NULL) AS la FROM parcels GROUP BY 1
), pl AS (SELECT b.building_id, p.city_id FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id),
hh AS (SELECT pl.city_id, count(*) AS n FROM households h JOIN pl ON h.building_id = pl.building_id GROUP BY 1),
jb AS (SELECT pl.city_id, count(DISTINCT j.job_id) AS n FROM jobs j JOIN pl ON j.building_id = pl.building_id GROUP BY 1)
SELECT CAST(cla.city_id AS INT) AS city_id, CAST(coalesce(cla.la, 0) AS INT) AS large_area_id,
       CAST(coalesce(hh.n, 0) AS BIGINT) AS households, CAST(coalesce(jb.n, 0) AS BIGINT) AS jobs
FROM cla LEFT JOIN hh ON cla.city_id = hh.city_id LEFT JOIN jb ON cla.city_id = jb.city_id
