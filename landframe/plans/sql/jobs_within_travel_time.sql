-- Per origin zone: jobs reachable by car within 30 minutes and by transit within 50 minutes.
WITH zj AS (
    SELECT p.zone_id, count(DISTINCT j.job_id) AS jobs
    FROM jobs j JOIN buildings b ON j.building_id = b.building_id JOIN parcels p ON b.parcel_id = p.parcel_id
    GROUP BY 1
)
SELECT s.from_zone_id AS zone_id,
       CAST(coalesce(sum(zj.jobs) FILTER (WHERE s.am_travel_time <= 30), 0) AS BIGINT) AS jobs_within_30_min,
       CAST(coalesce(sum(zj.jobs) FILTER (WHERE s.transit_time <= 50 AND s.transit_time <> -9999), 0) AS BIGINT) AS transit_jobs_50min
FROM zone_skims s LEFT JOIN zj ON s.to_zone_id = zj.zone_id
GROUP BY 1
