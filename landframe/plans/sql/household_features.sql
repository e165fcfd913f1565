-- Household features: size and worker flags, log income, head-age bin, region-wide income quartile.
WITH cuts AS (SELECT quantile_cont(CAST(income AS DOUBLE), [0.25, 0.5, 0.75]) AS c FROM households)
SELECT household_id,
       CAST(persons > 2 AS INT) AS hhsize_gt_2,
       CASE WHEN workers IS NULL THEN NULL ELSE CAST(workers > cars AS INT) END AS workers_gt_cars,
       CASE WHEN children IS NULL THEN NULL ELSE CAST(children > 0 AS INT) END AS has_children,
       ln(1 + CAST(greatest(income, 0) AS DOUBLE)) AS ln_income,
       CAST(CASE WHEN age_of_head > -1 AND age_of_head <= 4 THEN 1 WHEN age_of_head > 4 AND age_of_head <= 17 THEN 2
                 WHEN age_of_head > 17 AND age_of_head <= 24 THEN 3 WHEN age_of_head > 24 AND age_of_head <= 34 THEN 4
                 WHEN age_of_head > 34 AND age_of_head <= 64 THEN 5 WHEN age_of_head > 64 AND age_of_head <= 200 THEN 6
            END AS INT) AS age_of_head_bin,
       CAST(1 + CAST(c[1] < income AS INT) + CAST(c[2] < income AS INT) + CAST(c[3] < income AS INT) AS INT) AS income_quartile
FROM households CROSS JOIN cuts
