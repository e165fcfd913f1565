-- Negative log-likelihood and gradient at coefficients 0.1 (stories) and 0.2 (ln units), available pairs only.
WITH r AS (
    SELECT building_id, row_number() OVER (ORDER BY building_id) AS rk, count(*) OVER () AS n FROM buildings
), ba AS (
    SELECT building_id, CAST(coalesce(stories, 0) AS DOUBLE) AS stories,
           ln(1 + CAST(coalesce(residential_units, 0) AS DOUBLE)) AS ln_units,
           coalesce(sp_filter = 0, false) AS available
    FROM buildings
), pairs AS (
    SELECT h.household_id, CAST(coalesce(h.income, 0) AS DOUBLE) AS income, r2.building_id, s.slot = 0 AS chosen,
           ba.stories, ba.ln_units, ba.available
    FROM households h JOIN r r1 ON h.building_id = r1.building_id
    CROSS JOIN range(0, 5) s(slot)
    JOIN r r2 ON r2.rk = ((r1.rk - 1 + s.slot) % r1.n) + 1
    JOIN ba ON ba.building_id = r2.building_id
), d AS (
    SELECT * FROM pairs WHERE available
      AND household_id IN (SELECT household_id FROM pairs WHERE chosen AND available)
), u AS (
    SELECT *, 0.1 * stories + 0.2 * ln_units AS v FROM d
), e AS (
    SELECT *, exp(v) / sum(exp(v)) OVER (PARTITION BY household_id) AS p FROM u
), c AS (
    SELECT household_id,
           sum(CASE WHEN chosen THEN ln(p) END) AS lp,
           sum(CASE WHEN chosen THEN stories END) - sum(p * stories) AS g1,
           sum(CASE WHEN chosen THEN ln_units END) - sum(p * ln_units) AS g2
    FROM e GROUP BY 1
)
SELECT CAST(count(*) AS BIGINT) AS choosers, -sum(lp) AS neg_loglik, -sum(g1) AS grad_stories, -sum(g2) AS grad_ln_units FROM c
