-- The lowest covering id of five layers for every point, and two of the names.
SELECT point_id,
       min(id) FILTER (layer = 'country') AS country_id,
       min(id) FILTER (layer = 'region') AS region_id,
       min(id) FILTER (layer = 'county') AS county_id,
       min(id) FILTER (layer = 'locality') AS locality_id,
       min(id) FILTER (layer = 'neighbourhood') AS neighbourhood_id,
       arg_min(name, id) FILTER (layer = 'country') AS country_name,
       arg_min(name, id) FILTER (layer = 'locality') AS locality_name
FROM points LEFT JOIN covering_places USING (point_id)
GROUP BY point_id
