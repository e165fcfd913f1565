-- Distinct geography cells per parcel; parcel id kept for parcels over 2 acres with building activity.
WITH act AS (
    SELECT DISTINCT parcel_id FROM buildings WHERE year_built > 2020 OR year_removed IS NOT NULL
)
SELECT CAST(coalesce(p.large_area_id, 0) AS INT) AS large_area_id, p.city_id, p.school_id, p.zone_id,
       CAST(CASE WHEN p.parcel_sqft / 43560.0 > 2 AND act.parcel_id IS NOT NULL THEN p.parcel_id ELSE 0 END AS BIGINT) AS parcel_key,
       CAST(count(*) AS BIGINT) AS parcels
FROM parcels p LEFT JOIN act ON p.parcel_id = act.parcel_id
GROUP BY 1, 2, 3, 4, 5
