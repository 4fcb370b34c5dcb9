-- First and last ping and the seconds between, per clock hour.
WITH usable AS (
  SELECT * FROM pings
  WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), clean AS (
  SELECT user_id, ts, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, ts ORDER BY ingest_ts DESC, lat DESC, lon DESC) AS rn
    FROM usable) WHERE rn = 1
), cells AS (
  SELECT user_id, ts, date_trunc('hour', ts) AS hour,
    CAST(floor(lat * 1000.0) + CASE WHEN lat * 1000.0 - floor(lat * 1000.0) >= 0.5 THEN 1 ELSE 0 END AS BIGINT) AS y,
    CAST(floor(lon * 1000.0) + CASE WHEN lon * 1000.0 - floor(lon * 1000.0) >= 0.5 THEN 1 ELSE 0 END AS BIGINT) AS x
  FROM clean
)
SELECT hour, min(ts) AS t0, max(ts) AS t1, date_diff('second', min(ts), max(ts)) AS duration
FROM cells GROUP BY hour
