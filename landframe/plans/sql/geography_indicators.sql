-- Base-year indicators for region, large area, city, school district and zone (null ids as 0).
WITH p AS (
    SELECT parcel_id, coalesce(large_area_id, 0) AS la, coalesce(city_id, 0) AS city, coalesce(school_id, 0) AS school,
           coalesce(zone_id, 0) AS zone FROM parcels
), hh AS (SELECT building_id, count(*) AS n, sum(persons) AS pop FROM households GROUP BY 1),
jb AS (SELECT building_id, count(DISTINCT job_id) AS n FROM jobs GROUP BY 1),
gq AS (SELECT building_id, count(*) AS n FROM group_quarters GROUP BY 1),
pb AS (
    SELECT b.parcel_id, sum(coalesce(hh.n, 0)) AS households, sum(coalesce(hh.pop, 0)) AS household_population,
           sum(b.residential_units) AS residential_units, sum(coalesce(jb.n, 0)) AS jobs, sum(coalesce(gq.n, 0)) AS gq_population
    FROM buildings b LEFT JOIN hh ON b.building_id = hh.building_id LEFT JOIN jb ON b.building_id = jb.building_id
    LEFT JOIN gq ON b.building_id = gq.building_id GROUP BY 1
), f AS (
    SELECT p.*, coalesce(households, 0) AS households, coalesce(household_population, 0) AS household_population,
           coalesce(residential_units, 0) AS residential_units, coalesce(jobs, 0) AS jobs, coalesce(gq_population, 0) AS gq_population
    FROM p LEFT JOIN pb ON p.parcel_id = pb.parcel_id
), lv AS (
    SELECT 'region' AS level, CAST(1 AS BIGINT) AS geo_id, * FROM f
    UNION ALL SELECT 'large_area', CAST(la AS BIGINT), * FROM f
    UNION ALL SELECT 'city', CAST(city AS BIGINT), * FROM f
    UNION ALL SELECT 'school', CAST(school AS BIGINT), * FROM f
    UNION ALL SELECT 'zone', CAST(zone AS BIGINT), * FROM f
), s AS (
    SELECT level, geo_id, CAST(sum(households) AS BIGINT) AS households, CAST(sum(household_population) AS BIGINT) AS household_population,
           CAST(sum(residential_units) AS BIGINT) AS residential_units, CAST(sum(jobs) AS BIGINT) AS jobs,
           CAST(sum(gq_population) AS BIGINT) AS gq_population
    FROM lv GROUP BY 1, 2
), ages AS (
    SELECT p.*, pp.age FROM (SELECT DISTINCT * FROM persons) pp
    JOIN households h ON pp.household_id = h.household_id JOIN buildings b ON h.building_id = b.building_id
    JOIN p ON b.parcel_id = p.parcel_id WHERE pp.age IS NOT NULL
), al AS (
    SELECT 'region' AS level, CAST(1 AS BIGINT) AS geo_id, age FROM ages
    UNION ALL SELECT 'large_area', CAST(la AS BIGINT), age FROM ages
    UNION ALL SELECT 'city', CAST(city AS BIGINT), age FROM ages
    UNION ALL SELECT 'school', CAST(school AS BIGINT), age FROM ages
    UNION ALL SELECT 'zone', CAST(zone AS BIGINT), age FROM ages
), md AS (SELECT level, geo_id, quantile_cont(CAST(age AS DOUBLE), 0.5) AS median_person_age FROM al GROUP BY 1, 2)
SELECT 2020 AS year, s.level, s.geo_id, households, household_population,
       CASE WHEN households = 0 THEN NULL ELSE CAST(household_population AS DOUBLE) / households END AS household_size,
       residential_units,
       CASE WHEN residential_units = 0 THEN NULL ELSE CAST(residential_units - households AS DOUBLE) / residential_units END AS residential_vacancy_rate,
       jobs, gq_population, md.median_person_age
FROM s LEFT JOIN md ON s.level = md.level AND s.geo_id = md.geo_id
