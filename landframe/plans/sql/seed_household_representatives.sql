-- Per seed: household count and the first non-null value of each attribute by household_id.
SELECT seed_id, CAST(count(*) AS BIGINT) AS n_households,
       arg_min(persons, household_id) FILTER (WHERE persons IS NOT NULL) AS persons,
       arg_min(workers, household_id) FILTER (WHERE workers IS NOT NULL) AS workers,
       arg_min(children, household_id) FILTER (WHERE children IS NOT NULL) AS children,
       arg_min(cars, household_id) FILTER (WHERE cars IS NOT NULL) AS cars,
       arg_min(race_id, household_id) FILTER (WHERE race_id IS NOT NULL) AS race_id,
       arg_min(income, household_id) FILTER (WHERE income IS NOT NULL) AS income,
       arg_min(age_of_head, household_id) FILTER (WHERE age_of_head IS NOT NULL) AS age_of_head
FROM households
GROUP BY 1
