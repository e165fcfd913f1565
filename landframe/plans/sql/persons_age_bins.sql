-- Distinct persons per race and right-closed age bin (labelled by lower age; null or outside -> 0).
SELECT race_id, CAST(coalesce(CASE WHEN age > -1 AND age <= 15 THEN 0 WHEN age > 15 AND age <= 19 THEN 16 WHEN age > 19 AND age <= 21 THEN 20 WHEN age > 21 AND age <= 24 THEN 22 WHEN age > 24 AND age <= 29 THEN 25 WHEN age > 29 AND age <= 34 THEN 30 WHEN age > 34 AND age <= 44 THEN 35 WHEN age > 44 AND age <= 54 THEN 45 WHEN age > 54 AND age <= 59 THEN 55 WHEN age > 59 AND age <= 61 THEN 60 WHEN age > 61 AND age <= 64 THEN 62 WHEN age > 64 AND age <= 69 THEN 65 WHEN age > 69 AND age <= 74 THEN 70 WHEN age > 74 AND age <= 199 THEN 75 END, 0) AS INT) AS age_bin,
       CAST(count(*) AS BIGINT) AS persons, CAST(count(*) FILTER (WHERE worker = 1) AS BIGINT) AS workers
FROM (SELECT DISTINCT * FROM persons)
GROUP BY 1, 2
