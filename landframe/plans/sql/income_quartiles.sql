-- Per large area (null its own group): interpolated income quartile cuts and right-closed bin counts.
WITH cuts AS (
    SELECT large_area_id, quantile_cont(CAST(income AS DOUBLE), [0.25, 0.5, 0.75]) AS c FROM households GROUP BY 1
), b AS (
    SELECT h.large_area_id,
           1 + CAST(c[1] < h.income AS INT) + CAST(c[2] < h.income AS INT) + CAST(c[3] < h.income AS INT) AS q
    FROM households h JOIN cuts ON h.large_area_id IS NOT DISTINCT FROM cuts.large_area_id
), cnt AS (
    SELECT large_area_id, q, count(*) AS n FROM b GROUP BY 1, 2
), g AS (
    SELECT large_area_id, c, unnest([1, 2, 3, 4]) AS q FROM cuts
)
SELECT g.large_area_id, CAST(g.q AS INT) AS quartile, c[1] AS cut_25, c[2] AS cut_50, c[3] AS cut_75,
       CAST(coalesce(n, 0) AS BIGINT) AS households
FROM g LEFT JOIN cnt ON g.large_area_id IS NOT DISTINCT FROM cnt.large_area_id AND g.q = cnt.q
