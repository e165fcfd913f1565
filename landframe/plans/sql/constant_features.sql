-- Building features with no variance (min = max) within a large area; null and NaN as 0.
WITH bb AS (
    SELECT CAST(coalesce(p.large_area_id, 0) AS INT) AS la,
           CASE WHEN b.stories IS NULL OR NOT isfinite(CAST(b.stories AS DOUBLE)) THEN 0.0 ELSE CAST(b.stories AS DOUBLE) END AS stories,
           CASE WHEN b.year_built IS NULL OR NOT isfinite(CAST(b.year_built AS DOUBLE)) THEN 0.0 ELSE CAST(b.year_built AS DOUBLE) END AS year_built,
           CASE WHEN b.land_area IS NULL OR NOT isfinite(CAST(b.land_area AS DOUBLE)) THEN 0.0 ELSE CAST(b.land_area AS DOUBLE) END AS land_area,
           CASE WHEN b.residential_units IS NULL OR NOT isfinite(CAST(b.residential_units AS DOUBLE)) THEN 0.0 ELSE CAST(b.residential_units AS DOUBLE) END AS residential_units,
           CASE WHEN b.non_residential_sqft IS NULL OR NOT isfinite(CAST(b.non_residential_sqft AS DOUBLE)) THEN 0.0 ELSE CAST(b.non_residential_sqft AS DOUBLE) END AS non_residential_sqft,
           CASE WHEN b.sqft_per_unit IS NULL OR NOT isfinite(CAST(b.sqft_per_unit AS DOUBLE)) THEN 0.0 ELSE CAST(b.sqft_per_unit AS DOUBLE) END AS sqft_per_unit,
           CASE WHEN b.hu_filter IS NULL OR NOT isfinite(CAST(b.hu_filter AS DOUBLE)) THEN 0.0 ELSE CAST(b.hu_filter AS DOUBLE) END AS hu_filter,
           CASE WHEN b.mcd_model_quota IS NULL OR NOT isfinite(CAST(b.mcd_model_quota AS DOUBLE)) THEN 0.0 ELSE CAST(b.mcd_model_quota AS DOUBLE) END AS mcd_model_quota
    FROM buildings b LEFT JOIN parcels p ON b.parcel_id = p.parcel_id
)
SELECT la AS large_area_id, 'stories' AS feature, min(stories) AS value FROM bb GROUP BY 1 HAVING min(stories) = max(stories)
UNION ALL
SELECT la AS large_area_id, 'year_built' AS feature, min(year_built) AS value FROM bb GROUP BY 1 HAVING min(year_built) = max(year_built)
UNION ALL
SELECT la AS large_area_id, 'land_area' AS feature, min(land_area) AS value FROM bb GROUP BY 1 HAVING min(land_area) = max(land_area)
UNION ALL
SELECT la AS large_area_id, 'residential_units' AS feature, min(residential_units) AS value FROM bb GROUP BY 1 HAVING min(residential_units) = max(residential_units)
UNION ALL
SELECT la AS large_area_id, 'non_residential_sqft' AS feature, min(non_residential_sqft) AS value FROM bb GROUP BY 1 HAVING min(non_residential_sqft) = max(non_residential_sqft)
UNION ALL
SELECT la AS large_area_id, 'sqft_per_unit' AS feature, min(sqft_per_unit) AS value FROM bb GROUP BY 1 HAVING min(sqft_per_unit) = max(sqft_per_unit)
UNION ALL
SELECT la AS large_area_id, 'hu_filter' AS feature, min(hu_filter) AS value FROM bb GROUP BY 1 HAVING min(hu_filter) = max(hu_filter)
UNION ALL
SELECT la AS large_area_id, 'mcd_model_quota' AS feature, min(mcd_model_quota) AS value FROM bb GROUP BY 1 HAVING min(mcd_model_quota) = max(mcd_model_quota)
