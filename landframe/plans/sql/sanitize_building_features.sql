-- Numeric building features as doubles; null, NaN and infinities become 0.
SELECT building_id,
       CASE WHEN building_type_id IS NULL OR NOT isfinite(CAST(building_type_id AS DOUBLE)) THEN 0.0 ELSE CAST(building_type_id AS DOUBLE) END AS building_type_id,
       CASE WHEN residential_units IS NULL OR NOT isfinite(CAST(residential_units AS DOUBLE)) THEN 0.0 ELSE CAST(residential_units AS DOUBLE) END AS residential_units,
       CASE WHEN non_residential_sqft IS NULL OR NOT isfinite(CAST(non_residential_sqft AS DOUBLE)) THEN 0.0 ELSE CAST(non_residential_sqft AS DOUBLE) END AS non_residential_sqft,
       CASE WHEN sqft_per_unit IS NULL OR NOT isfinite(CAST(sqft_per_unit AS DOUBLE)) THEN 0.0 ELSE CAST(sqft_per_unit AS DOUBLE) END AS sqft_per_unit,
       CASE WHEN stories IS NULL OR NOT isfinite(CAST(stories AS DOUBLE)) THEN 0.0 ELSE CAST(stories AS DOUBLE) END AS stories,
       CASE WHEN year_built IS NULL OR NOT isfinite(CAST(year_built AS DOUBLE)) THEN 0.0 ELSE CAST(year_built AS DOUBLE) END AS year_built,
       CASE WHEN land_area IS NULL OR NOT isfinite(CAST(land_area AS DOUBLE)) THEN 0.0 ELSE CAST(land_area AS DOUBLE) END AS land_area,
       CASE WHEN market_value IS NULL OR NOT isfinite(CAST(market_value AS DOUBLE)) THEN 0.0 ELSE CAST(market_value AS DOUBLE) END AS market_value,
       CASE WHEN sqft_price_res IS NULL OR NOT isfinite(CAST(sqft_price_res AS DOUBLE)) THEN 0.0 ELSE CAST(sqft_price_res AS DOUBLE) END AS sqft_price_res,
       CASE WHEN sqft_price_nonres IS NULL OR NOT isfinite(CAST(sqft_price_nonres AS DOUBLE)) THEN 0.0 ELSE CAST(sqft_price_nonres AS DOUBLE) END AS sqft_price_nonres
FROM buildings
