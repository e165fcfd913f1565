-- Buildings planned to open (2021-2050) or be demolished, per year, with parcel city and area.
SELECT CAST(b.year_built AS INT) AS year, 'built' AS change, b.building_id, p.city_id, p.large_area_id,
       b.residential_units, b.non_residential_sqft
FROM buildings b LEFT JOIN parcels p ON b.parcel_id = p.parcel_id
WHERE b.year_built BETWEEN 2021 AND 2050
UNION ALL
SELECT CAST(b.year_removed AS INT), 'demolished', b.building_id, p.city_id, p.large_area_id,
       b.residential_units, b.non_residential_sqft
FROM buildings b LEFT JOIN parcels p ON b.parcel_id = p.parcel_id
WHERE b.year_removed IS NOT NULL
