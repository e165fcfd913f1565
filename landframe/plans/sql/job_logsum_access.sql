-- Per origin zone: ln(sum of jobs (or population) at destinations times exp(-0.2 * generalized cost)).
WITH pl AS (SELECT b.building_id, p.zone_id FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id),
zj AS (SELECT pl.zone_id, count(DISTINCT j.job_id) AS jobs FROM jobs j JOIN pl ON j.building_id = pl.building_id GROUP BY 1),
zp AS (SELECT pl.zone_id, sum(h.persons) AS pop FROM households h JOIN pl ON h.building_id = pl.building_id GROUP BY 1),
s AS (
    SELECT s.from_zone_id,
           sum(coalesce(zj.jobs, 0) * exp(-0.2 * s.generalized_cost)) AS sj,
           sum(coalesce(zp.pop, 0) * exp(-0.2 * s.generalized_cost)) AS sp
    FROM zone_skims s LEFT JOIN zj ON s.to_zone_id = zj.zone_id LEFT JOIN zp ON s.to_zone_id = zp.zone_id
    GROUP BY 1
)
SELECT from_zone_id AS zone_id, CASE WHEN sj > 0 THEN ln(sj) END AS zones_logsum_jobs,
       CASE WHEN sp > 0 THEN ln(sp) END AS zones_logsum_pop
FROM s
