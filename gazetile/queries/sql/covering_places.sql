-- Each point with the places whose surface covers it: it is on an edge, or a ray to the east crosses an odd number.
WITH rings AS (
    SELECT id, unnest(flatten(geom.polygons)) AS ring FROM places
), edges AS (
    SELECT id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings
), edges_by_band AS (
    SELECT *, unnest(generate_series(floor(16 * least(a.y, b.y))::int, floor(16 * greatest(a.y, b.y))::int)) AS band
    FROM edges
), candidates AS MATERIALIZED (
    SELECT points.*, id, floor(16 * lat)::bigint AS band
    FROM points JOIN place_boxes ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
), rays AS (
    SELECT *, sign((b.x - a.x) * (lat - a.y) - (b.y - a.y) * (lon - a.x)) AS side
    FROM candidates JOIN edges_by_band USING (id, band)
    WHERE lat BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
)
SELECT point_id, device_id, ts, id, name, layer
FROM rays JOIN places USING (id)
GROUP BY point_id, device_id, ts, id, name, layer
HAVING count(*) FILTER ((a.y > lat) != (b.y > lat) AND side = sign(b.y - a.y)) % 2 = 1
    OR bool_or(side = 0 AND lon BETWEEN least(a.x, b.x) AND greatest(a.x, b.x))
