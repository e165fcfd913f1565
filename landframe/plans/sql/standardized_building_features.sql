-- Z-scores within each large area with sample deviation; 0 where the deviation is 0 or undefined.
WITH bb AS (
    SELECT b.building_id, CAST(coalesce(p.large_area_id, 0) AS INT) AS la,
           CAST(coalesce(b.stories, 0) AS DOUBLE) AS stories, CAST(coalesce(b.year_built, 0) AS DOUBLE) AS year_built,
           CASE WHEN b.land_area IS NULL OR NOT isfinite(b.land_area) THEN 0.0 ELSE b.land_area END AS land_area,
           CAST(coalesce(b.residential_units, 0) AS DOUBLE) AS residential_units
    FROM buildings b LEFT JOIN parcels p ON b.parcel_id = p.parcel_id
), s AS (
    SELECT la, avg(stories) m1, stddev_samp(stories) s1, avg(year_built) m2, stddev_samp(year_built) s2,
           avg(land_area) m3, stddev_samp(land_area) s3, avg(residential_units) m4, stddev_samp(residential_units) s4
    FROM bb GROUP BY 1
)
SELECT building_id,
       CASE WHEN s1 IS NULL OR s1 = 0 THEN 0.0 ELSE (stories - m1) / s1 END AS z_stories,
       CASE WHEN s2 IS NULL OR s2 = 0 THEN 0.0 ELSE (year_built - m2) / s2 END AS z_year_built,
       CASE WHEN s3 IS NULL OR s3 = 0 THEN 0.0 ELSE (land_area - m3) / s3 END AS z_land_area,
       CASE WHEN s4 IS NULL OR s4 = 0 THEN 0.0 ELSE (residential_units - m4) / s4 END AS z_residential_units
FROM bb JOIN s ON bb.la = s.la
