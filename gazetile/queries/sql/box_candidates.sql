-- Each point with the places whose box holds it.
SELECT point_id, id, layer
FROM points
JOIN place_boxes ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
JOIN places USING (id)
