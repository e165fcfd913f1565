-- Households per block group and year, and the change over two years (a missing year counts as 0 after the first).
WITH c AS (
    SELECT DISTINCT blkgrp, year, CAST(households AS BIGINT) AS households FROM block_group_history WHERE year < 2020
    UNION ALL SELECT blkgrp, 2020, count(*) FROM households WHERE blkgrp IS NOT NULL GROUP BY 1
), s AS (SELECT blkgrp, min(year) AS first FROM c GROUP BY 1),
g AS (SELECT s.blkgrp, s.first, y.year FROM s JOIN range((SELECT min(year) FROM c), 2021) y(year) ON y.year >= s.first),
v AS (SELECT g.*, coalesce(c.households, 0) AS households FROM g LEFT JOIN c ON g.blkgrp = c.blkgrp AND g.year = c.year)
SELECT a.blkgrp, CAST(a.year AS INT) AS year, a.households, a.households - b.households AS trend
FROM v a LEFT JOIN v b ON a.blkgrp = b.blkgrp AND b.year = a.year - 2
