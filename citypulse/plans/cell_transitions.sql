-- Direct moves between different cells, per pair.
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
), seq AS (
  SELECT user_id, y, x, lag(y) OVER w AS py, lag(x) OVER w AS px FROM cells WINDOW w AS (PARTITION BY user_id ORDER BY ts)
)
SELECT py / 1000.0 AS from_lat, px / 1000.0 AS from_lon, y / 1000.0 AS to_lat, x / 1000.0 AS to_lon,
  count(*) AS n, count(DISTINCT user_id) AS users
FROM seq WHERE py IS NOT NULL AND (py <> y OR px <> x) GROUP BY py, px, y, x
