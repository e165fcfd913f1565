-- Buildings planned to open in 2030 with parcel zone and city; non-residential ones protected.
SELECT b.building_id, b.event_id, p.zone_id, p.city_id, b.residential_units, b.non_residential_sqft,
       CASE WHEN b.residential_units = 0 THEN -1 ELSE 0 END AS sp_filter_out
FROM buildings b LEFT JOIN parcels p ON b.parcel_id = p.parcel_id
WHERE b.event_id IS NOT NULL AND b.year_built = 2030
