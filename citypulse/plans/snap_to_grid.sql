-- Pings with a finite position and their cell.
WITH s AS (
  SELECT user_id, ts, lat, lon,
    CAST(floor(lat * 1000.0) + CASE WHEN lat * 1000.0 - floor(lat * 1000.0) >= 0.5 THEN 1 ELSE 0 END AS BIGINT) AS y,
    CAST(floor(lon * 1000.0) + CASE WHEN lon * 1000.0 - floor(lon * 1000.0) >= 0.5 THEN 1 ELSE 0 END AS BIGINT) AS x
  FROM pings WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
)
SELECT user_id, ts, lat, lon, y, x, y / 1000.0 AS cell_lat, x / 1000.0 AS cell_lon FROM s
