-- Feed rows per quality outcome.
WITH usable AS (
  SELECT * FROM pings
  WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ts ORDER BY ingest_ts DESC, lat DESC, lon DESC, accuracy_m DESC NULLS LAST) AS rn
  FROM usable
), clean AS (
  SELECT user_id, ts, lat, lon, accuracy_m, ingest_ts FROM ranked WHERE rn = 1
), cells AS (
  SELECT user_id, ts, lat, lon, date_trunc('hour', ts) AS hour,
    CAST(floor(lat * 1000.0) + CASE WHEN lat * 1000.0 - floor(lat * 1000.0) >= 0.5 THEN 1 ELSE 0 END AS BIGINT) AS y,
    CAST(floor(lon * 1000.0) + CASE WHEN lon * 1000.0 - floor(lon * 1000.0) >= 0.5 THEN 1 ELSE 0 END AS BIGINT) AS x
  FROM clean
), outcome AS (
  SELECT CASE WHEN ts IS NULL THEN 'null_time' WHEN lat IS NULL OR lon IS NULL THEN 'null_position'
    WHEN NOT (isfinite(lat) AND isfinite(lon)) THEN 'non_finite' END AS reason FROM pings
)
SELECT reason, count(*) AS n FROM outcome WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'repeat', count(*) FROM ranked WHERE rn > 1 HAVING count(*) > 0
UNION ALL SELECT 'ok', count(*) FROM clean HAVING count(*) > 0
