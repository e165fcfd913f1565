-- Road nodes of each network inside the inclusive bounding box of city 1's parcel centroids.
WITH box AS (
    SELECT min(centroid_x) AS xmin, max(centroid_x) AS xmax, min(centroid_y) AS ymin, max(centroid_y) AS ymax
    FROM parcels WHERE city_id = 1
), nodes AS (
    SELECT network, node_id, min(x) AS x, min(y) AS y FROM (
        SELECT network, from_node_id AS node_id, from_x AS x, from_y AS y FROM road_links
        UNION ALL SELECT network, to_node_id, to_x, to_y FROM road_links
    ) GROUP BY 1, 2
)
SELECT network, node_id, x, y FROM nodes, box
WHERE network IN ('walk', 'drive') AND x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
