-- Per zone: distinct persons of placed households in five age groups; distinct placed jobs per sector.
WITH pl AS (
    SELECT b.building_id, p.zone_id FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
), pa AS (
    SELECT pl.zone_id,
           count(*) FILTER (WHERE pp.age BETWEEN 0 AND 4) AS age_0_4,
           count(*) FILTER (WHERE pp.age BETWEEN 5 AND 17) AS age_5_17,
           count(*) FILTER (WHERE pp.age BETWEEN 18 AND 34) AS age_18_34,
           count(*) FILTER (WHERE pp.age BETWEEN 35 AND 64) AS age_35_64,
           count(*) FILTER (WHERE pp.age >= 65) AS age_65_up
    FROM (SELECT DISTINCT * FROM persons) pp
    JOIN households h ON pp.household_id = h.household_id
    JOIN pl ON h.building_id = pl.building_id
    GROUP BY 1
), js AS (
    SELECT pl.zone_id,
           [CAST(count(*) FILTER (WHERE sector_id = 1) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 2) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 3) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 4) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 5) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 6) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 7) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 8) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 9) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 10) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 11) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 12) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 13) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 14) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 15) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 16) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 17) AS BIGINT),
           CAST(count(*) FILTER (WHERE sector_id = 18) AS BIGINT)] AS jobs_sector,
           count(*) FILTER (WHERE sector_id IN (14, 15, 19)) AS health_jobs
    FROM (SELECT DISTINCT job_id, building_id, sector_id FROM jobs) j
    JOIN pl ON j.building_id = pl.building_id
    GROUP BY 1
), z AS (SELECT DISTINCT zone_id FROM parcels)
SELECT z.zone_id,
       CAST(coalesce(age_0_4, 0) AS BIGINT) AS age_0_4,
       CAST(coalesce(age_5_17, 0) AS BIGINT) AS age_5_17,
       CAST(coalesce(age_18_34, 0) AS BIGINT) AS age_18_34,
       CAST(coalesce(age_35_64, 0) AS BIGINT) AS age_35_64,
       CAST(coalesce(age_65_up, 0) AS BIGINT) AS age_65_up,
       coalesce(jobs_sector, [CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT)]) AS jobs_sector,
       CAST(coalesce(health_jobs, 0) AS BIGINT) AS health_jobs
FROM z LEFT JOIN pa ON z.zone_id = pa.zone_id LEFT JOIN js ON z.zone_id = js.zone_id
