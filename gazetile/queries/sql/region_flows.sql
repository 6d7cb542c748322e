-- The moves of devices between regions.
WITH tagged AS (
    SELECT point_id, device_id, ts, min(id) AS to_id
    FROM covering_places
    WHERE layer = 'region' AND device_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY point_id, device_id, ts
), steps AS (
    SELECT *, lag(to_id) OVER track AS from_id, epoch_us(ts) - lag(epoch_us(ts)) OVER track AS micros
    FROM tagged
    WINDOW track AS (PARTITION BY device_id ORDER BY ts, point_id)
)
SELECT from_id, to_id, count(*) AS n_moves, count(DISTINCT device_id) AS n_devices, avg(micros) / 1e6 AS mean_seconds
FROM steps
WHERE from_id != to_id
GROUP BY from_id, to_id
