-- Price per square foot from market value: max(value, 0) / 0.7 / area; undefined, negative or > 1000 -> 0.
WITH v AS (
    SELECT building_id,
           CASE WHEN market_value IS NULL OR isnan(market_value) THEN NULL ELSE greatest(market_value, 0) END AS v,
           CASE WHEN sqft_per_unit IS NULL OR NOT isfinite(sqft_per_unit) THEN NULL
                ELSE floor(sqft_per_unit) * residential_units END AS res_area,
           non_residential_sqft
    FROM buildings
), p AS (
    SELECT building_id,
           v / 0.7 / nullif(CAST(res_area AS DOUBLE), 0) AS res,
           v / 0.7 / nullif(CAST(non_residential_sqft AS DOUBLE), 0) AS nonres
    FROM v
)
SELECT building_id,
       CASE WHEN res IS NOT NULL AND isfinite(res) AND res >= 0 AND res <= 1000 THEN res ELSE 0.0 END AS price_res,
       CASE WHEN nonres IS NOT NULL AND isfinite(nonres) AND nonres >= 0 AND nonres <= 1000 THEN nonres ELSE 0.0 END AS price_nonres
FROM p
