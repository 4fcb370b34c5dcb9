-- Cells holding more than 1% of a day's pings, with exact counts.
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
), per AS (SELECT CAST(ts AS DATE) AS day, y, x, count(*) AS n FROM cells GROUP BY ALL),
tot AS (SELECT day, sum(n) AS t FROM per GROUP BY day)
SELECT per.day, y / 1000.0 AS lat, x / 1000.0 AS lon, n AS n_est FROM per JOIN tot USING (day) WHERE n > t * 0.01
