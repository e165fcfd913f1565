-- Per large area: job spaces (400 sqft each) needed for non-home-based jobs at 10% vacancy.
WITH d AS (
    SELECT large_area_id, count(DISTINCT job_id) AS demand FROM jobs
    WHERE home_based_status = 0 AND large_area_id IS NOT NULL GROUP BY 1
), s AS (
    SELECT p.large_area_id, sum(floor(b.non_residential_sqft / 400)) AS supply
    FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
    WHERE p.large_area_id IS NOT NULL GROUP BY 1
)
SELECT CAST(coalesce(d.large_area_id, s.large_area_id) AS INT) AS large_area_id,
       CAST(coalesce(demand, 0) AS BIGINT) AS demand, CAST(coalesce(supply, 0) AS BIGINT) AS supply,
       CAST(floor(greatest(coalesce(demand, 0) / 0.9 - coalesce(supply, 0), 0)) AS BIGINT) AS gap
FROM d FULL OUTER JOIN s ON d.large_area_id = s.large_area_id
