-- Per zone: land, households, population (households and group quarters), jobs, densities.
WITH pl AS (
    SELECT b.building_id, p.zone_id FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
), hh AS (
    SELECT pl.zone_id, count(*) AS households, sum(h.persons) AS population
    FROM households h JOIN pl ON h.building_id = pl.building_id GROUP BY 1
), gq AS (
    SELECT pl.zone_id, count(*) AS gq FROM group_quarters g JOIN pl ON g.building_id = pl.building_id GROUP BY 1
), jb AS (
    SELECT pl.zone_id, count(DISTINCT j.job_id) AS jobs FROM jobs j JOIN pl ON j.building_id = pl.building_id GROUP BY 1
), ac AS (
    SELECT zone_id, sum(parcel_sqft) / 43560.0 AS acres FROM parcels GROUP BY 1
), ea AS (
    SELECT zone_id, sum(parcel_sqft) / 43560.0 AS employment_acres FROM parcels p
    WHERE EXISTS (SELECT 1 FROM buildings b WHERE b.parcel_id = p.parcel_id AND b.building_type_id NOT IN (81, 82, 83, 84))
    GROUP BY 1
), t AS (
    SELECT ac.zone_id, ac.acres,
           CAST(coalesce(hh.households, 0) AS BIGINT) AS households,
           CAST(coalesce(hh.population, 0) AS BIGINT) AS household_population,
           CAST(coalesce(gq.gq, 0) AS BIGINT) AS gq_population,
           CAST(coalesce(jb.jobs, 0) AS BIGINT) AS total_jobs,
           CAST(coalesce(ea.employment_acres, 0) AS DOUBLE) AS employment_acres
    FROM ac LEFT JOIN hh ON ac.zone_id = hh.zone_id LEFT JOIN gq ON ac.zone_id = gq.zone_id
    LEFT JOIN jb ON ac.zone_id = jb.zone_id LEFT JOIN ea ON ac.zone_id = ea.zone_id
)
SELECT zone_id, acres, households, household_population, gq_population,
       household_population + gq_population AS total_population, total_jobs,
       CASE WHEN acres = 0 THEN NULL ELSE (household_population + gq_population) / acres END AS population_density,
       CASE WHEN acres = 0 THEN NULL ELSE total_jobs / acres END AS employment_density,
       employment_acres
FROM t
