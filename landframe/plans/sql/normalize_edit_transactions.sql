-- Normalized edit rows with copies, action order and validity.
WITH norm AS (
    SELECT transaction_id, year, lower(trim(action)) AS action, lower(trim(agents)) AS agents,
           agent_expression, location_expression, amount
    FROM edit_transactions
), tx AS (
    SELECT transaction_id, count(DISTINCT year) AS ny, count(DISTINCT agents) AS na,
           count(*) FILTER (WHERE year IS NULL) AS nyn, count(*) FILTER (WHERE agents IS NULL) AS nan_
    FROM norm GROUP BY 1
), d AS (
    SELECT transaction_id, year, action, agents, agent_expression, location_expression, amount, count(*) AS copies
    FROM norm GROUP BY ALL
)
SELECT d.transaction_id, d.year, d.action, d.agents, d.agent_expression, d.location_expression, d.amount,
       CAST(CASE d.action WHEN 'clone' THEN 1 WHEN 'subtract_pop' THEN 2 WHEN 'subtract' THEN 3 WHEN 'add_pop' THEN 4
                          WHEN 'add' THEN 5 WHEN 'target_pop' THEN 6 WHEN 'target' THEN 7 END AS INT) AS action_order,
       CAST(d.copies AS BIGINT) AS copies,
       coalesce(d.action IN ('clone', 'subtract_pop', 'subtract', 'add_pop', 'add', 'target_pop', 'target')
                AND d.agents IN ('households', 'jobs', 'group_quarters') AND d.amount >= 0
                AND tx.ny = 1 AND tx.na = 1 AND tx.nyn = 0 AND tx.nan_ = 0, false) AS valid
FROM d LEFT JOIN tx ON d.transaction_id = tx.transaction_id
