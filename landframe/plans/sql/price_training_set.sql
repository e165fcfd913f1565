-- Price training rows: hedonic_id = area * 100 + type; size > 0 and 1 < price < 650; label ln(1 + price).
WITH bp AS (
    SELECT b.*, p.large_area_id,
           CASE WHEN b.building_type_id BETWEEN 81 AND 84 THEN b.sqft_price_res ELSE b.sqft_price_nonres END AS price,
           CASE WHEN b.building_type_id BETWEEN 81 AND 84 THEN b.residential_units ELSE b.non_residential_sqft END AS size
    FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
    WHERE p.large_area_id IS NOT NULL
)
SELECT building_id, CAST(large_area_id * 100 + building_type_id AS INT) AS hedonic_id, ln(1 + price) AS label
FROM bp
WHERE price IS NOT NULL AND isfinite(price) AND price > 1 AND price < 650 AND size > 0
