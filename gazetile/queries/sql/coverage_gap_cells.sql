-- The one-degree cells that have points in no country.
SELECT floor(lon)::int AS cell_x, floor(lat)::int AS cell_y, count(*) AS n_points,
       count(*) FILTER (point_id NOT IN (SELECT point_id FROM covering_places WHERE layer = 'country')) AS n_no_country,
       count(*) FILTER (point_id NOT IN (SELECT point_id FROM covering_places)) AS n_no_place
FROM points
WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
GROUP BY cell_x, cell_y
HAVING n_no_country > 0
