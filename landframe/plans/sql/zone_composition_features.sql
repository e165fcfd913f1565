-- Zone composition: mean household size, modal income quartile, race-1 share, log job density, FAR.
WITH cuts AS (
    SELECT quantile_cont(CAST(income AS DOUBLE), [0.25, 0.5, 0.75]) AS c FROM households
), ph AS (
    SELECT p.zone_id, h.persons, h.race_id,
           1 + CAST(c[1] < h.income AS INT) + CAST(c[2] < h.income AS INT) + CAST(c[3] < h.income AS INT) AS iq
    FROM households h CROSS JOIN cuts
    JOIN buildings b ON h.building_id = b.building_id JOIN parcels p ON b.parcel_id = p.parcel_id
), hz AS (
    SELECT zone_id, avg(persons) AS mean_zonal_hhsize,
           avg(CASE WHEN race_id = 1 THEN 1.0 ELSE 0.0 END) AS prop_race_1
    FROM ph GROUP BY 1
), md AS (
    SELECT zone_id, iq FROM (
        SELECT zone_id, iq, row_number() OVER (PARTITION BY zone_id ORDER BY n DESC, iq ASC) AS rn
        FROM (SELECT zone_id, iq, count(*) AS n FROM ph GROUP BY 1, 2)
    ) WHERE rn = 1
), jz AS (
    SELECT p.zone_id, count(DISTINCT j.job_id) AS jobs
    FROM jobs j JOIN buildings b ON j.building_id = b.building_id JOIN parcels p ON b.parcel_id = p.parcel_id
    GROUP BY 1
), fl AS (
    SELECT p.zone_id, sum(b.non_residential_sqft + b.residential_units * coalesce(b.sqft_per_unit, 0)) AS floor_area
    FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id GROUP BY 1
), ld AS (
    SELECT zone_id, sum(parcel_sqft) AS sqft FROM parcels GROUP BY 1
)
SELECT ld.zone_id, hz.mean_zonal_hhsize, CAST(md.iq AS INT) AS mode_income_quartile, hz.prop_race_1,
       CASE WHEN ld.sqft / 43560.0 <> 0 THEN ln(1 + coalesce(jz.jobs, 0) / (ld.sqft / 43560.0)) END AS ln_empden,
       CASE WHEN ld.sqft <> 0 THEN coalesce(fl.floor_area, 0) / ld.sqft END AS far
FROM ld LEFT JOIN hz ON ld.zone_id = hz.zone_id LEFT JOIN md ON ld.zone_id = md.zone_id
LEFT JOIN jz ON ld.zone_id = jz.zone_id LEFT JOIN fl ON ld.zone_id = fl.zone_id
