-- The points and devices of every place, including places without any.
SELECT id, places.name, places.layer,
       count(point_id) AS n_points, count(DISTINCT device_id) AS n_devices, min(ts) AS first_ts, max(ts) AS last_ts
FROM places LEFT JOIN covering_places USING (id)
GROUP BY id, places.name, places.layer
