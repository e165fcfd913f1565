-- Per target row: base-year placed households and units of the city beside its household target.
WITH a AS (
    SELECT p.city_id, count(*) AS households
    FROM households h JOIN buildings b ON h.building_id = b.building_id JOIN parcels p ON b.parcel_id = p.parcel_id
    GROUP BY 1
), u AS (
    SELECT p.city_id, sum(b.residential_units) AS units FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id GROUP BY 1
)
SELECT t.city_id, t.year, CAST(t.households AS BIGINT) AS target, CAST(coalesce(a.households, 0) AS BIGINT) AS households,
       CAST(coalesce(u.units, 0) AS BIGINT) AS units, CAST(coalesce(a.households, 0) - t.households AS BIGINT) AS difference
FROM municipal_targets t LEFT JOIN a ON t.city_id = a.city_id LEFT JOIN u ON t.city_id = u.city_id
