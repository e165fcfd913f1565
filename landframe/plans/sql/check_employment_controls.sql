-- 2021 employment control rows whose distinct job count differs from the total.
WITH n AS (SELECT large_area_id, sector_id, count(DISTINCT job_id) AS jobs FROM jobs GROUP BY 1, 2)
SELECT c.large_area_id, c.sector_id, CAST(coalesce(n.jobs, 0) AS BIGINT) AS jobs, CAST(c.total_number_of_jobs AS BIGINT) AS total,
       CASE WHEN coalesce(n.jobs, 0) = 0 AND c.total_number_of_jobs > 0 THEN 'no_rows' ELSE 'miss' END AS status
FROM employment_controls c LEFT JOIN n ON c.large_area_id = n.large_area_id AND c.sector_id = n.sector_id
WHERE c.year = 2021 AND coalesce(n.jobs, 0) <> c.total_number_of_jobs
