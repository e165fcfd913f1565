-- Matching jobs (sector 14, not home-based, buildings in large area 125) before and after removing up to 500.
WITH m AS (
    SELECT count(*) AS n FROM (SELECT DISTINCT * FROM jobs) j
    JOIN buildings b ON j.building_id = b.building_id JOIN parcels p ON b.parcel_id = p.parcel_id
    WHERE j.sector_id = 14 AND j.home_based_status = 0 AND p.large_area_id = 125
)
SELECT 'removed' AS place, CAST(least(n, 500) AS BIGINT) AS jobs FROM m
UNION ALL SELECT 'matching_before', CAST(n AS BIGINT) FROM m
UNION ALL SELECT 'matching_after', CAST(n - least(n, 500) AS BIGINT) FROM m
