-- Per city: acres, placed households, their persons, distinct placed jobs, densities.
WITH pl AS (
    SELECT b.building_id, p.city_id FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
), hh AS (
    SELECT pl.city_id, count(*) AS households, sum(h.persons) AS population
    FROM households h JOIN pl ON h.building_id = pl.building_id GROUP BY 1
), jb AS (
    SELECT pl.city_id, count(DISTINCT j.job_id) AS jobs
    FROM jobs j JOIN pl ON j.building_id = pl.building_id GROUP BY 1
), ac AS (
    SELECT city_id, sum(parcel_sqft) / 43560.0 AS acres FROM parcels GROUP BY 1
)
SELECT ac.city_id,
       ac.acres,
       CAST(coalesce(hh.households, 0) AS BIGINT) AS households,
       CAST(coalesce(hh.population, 0) AS BIGINT) AS population,
       CAST(coalesce(jb.jobs, 0) AS BIGINT) AS jobs,
       CASE WHEN ac.acres = 0 THEN NULL ELSE coalesce(hh.households, 0) / ac.acres END AS household_density,
       CASE WHEN ac.acres = 0 THEN NULL ELSE coalesce(jb.jobs, 0) / ac.acres END AS job_density
FROM ac LEFT JOIN hh ON ac.city_id = hh.city_id LEFT JOIN jb ON ac.city_id = jb.city_id
