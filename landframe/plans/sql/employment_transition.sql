-- Per 2021 employment control segment: wanted total, distinct jobs before, jobs after (total unless no donor), shortfall.
WITH n AS (SELECT large_area_id, sector_id, count(*) AS n FROM (SELECT DISTINCT * FROM jobs) GROUP BY 1, 2),
c AS (SELECT large_area_id, sector_id, sum(total_number_of_jobs) AS t FROM employment_controls WHERE year = 2021 GROUP BY 1, 2)
SELECT c.large_area_id, c.sector_id, CAST(c.t AS BIGINT) AS wanted, CAST(coalesce(n.n, 0) AS BIGINT) AS before,
       CAST(CASE WHEN coalesce(n.n, 0) = 0 THEN 0 ELSE c.t END AS BIGINT) AS achieved,
       CAST(c.t - CASE WHEN coalesce(n.n, 0) = 0 THEN 0 ELSE c.t END AS BIGINT) AS short
FROM c LEFT JOIN n ON c.large_area_id = n.large_area_id AND c.sector_id = n.sector_id
