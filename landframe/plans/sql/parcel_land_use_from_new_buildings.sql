-- Land use of parcels with buildings built in 2030 becomes the median of their type codes.
WITH m AS (
    SELECT parcel_id, median(building_type_id) AS med FROM buildings WHERE year_built = 2030 GROUP BY 1
)
SELECT p.parcel_id, CAST(coalesce(m.med, p.land_use_type_id) AS DOUBLE) AS land_use_type_id_out,
       m.med IS NOT NULL AS changed
FROM parcels p LEFT JOIN m ON p.parcel_id = m.parcel_id
