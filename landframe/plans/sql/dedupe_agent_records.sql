-- Keys of persons and jobs delivered more than once, with the number of rows carrying them.
SELECT 'persons' AS table_name, person_id AS key_id, CAST(count(*) AS BIGINT) AS copies FROM persons GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'jobs', job_id, CAST(count(*) AS BIGINT) FROM jobs GROUP BY 2 HAVING count(*) >= 2
