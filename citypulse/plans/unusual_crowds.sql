-- Visitors of each cell and clock hour against the same hour of the other days.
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
), v AS (
  SELECT hour, y, x, count(DISTINCT user_id) AS users FROM cells GROUP BY hour, y, x
), days AS (
  SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM clean
), compared AS (
  SELECT a.hour, a.y, a.x, a.users,
    (SELECT avg(coalesce(b.users, 0)) FROM days d
     LEFT JOIN v b ON b.y = a.y AND b.x = a.x AND b.hour = d.day + (a.hour - date_trunc('day', a.hour))
     WHERE d.day <> a.hour::DATE) AS usual
  FROM v a
)
SELECT hour, y / 1000.0 AS lat, x / 1000.0 AS lon, users, usual, users - usual AS excess FROM compared
