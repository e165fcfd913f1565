-- Nearest walk and drive node of every parcel centroid by planar distance; lowest node id on a tie.
WITH nodes AS (
    SELECT network, node_id, min(x) AS x, min(y) AS y FROM (
        SELECT network, from_node_id AS node_id, from_x AS x, from_y AS y FROM road_links
        UNION ALL SELECT network, to_node_id, to_x, to_y FROM road_links
    ) GROUP BY 1, 2
), d AS (
    SELECT p.parcel_id, n.network, n.node_id,
           sqrt(pow(p.centroid_x - n.x, 2) + pow(p.centroid_y - n.y, 2)) AS dist
    FROM parcels p CROSS JOIN nodes n
), b AS (
    SELECT * FROM (
        SELECT d.*, row_number() OVER (PARTITION BY parcel_id, network ORDER BY dist, node_id) AS rn FROM d
    ) WHERE rn = 1
)
SELECT p.parcel_id, w.node_id AS walk_node, w.dist AS walk_dist, v.node_id AS drive_node, v.dist AS drive_dist
FROM parcels p
LEFT JOIN b w ON w.parcel_id = p.parcel_id AND w.network = 'walk'
LEFT JOIN b v ON v.parcel_id = p.parcel_id AND v.network = 'drive'
