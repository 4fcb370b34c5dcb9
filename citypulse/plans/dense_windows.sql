-- Every window of the whole-table heatmap, empty ones included.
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
), b AS (
  SELECT min(ts) AS t0, date_diff('second', min(ts), max(ts)) AS d FROM cells
), windows AS (
  SELECT s.step, b.t0 + to_seconds(k.k * s.step) AS ws
  FROM b, (SELECT unnest([5, 10, 15]) AS step) s,
       LATERAL (SELECT unnest(range(0, CAST(ceil(b.d / s.step) AS BIGINT))) AS k) k
  WHERE k.k * s.step < b.d
), counted AS (
  SELECT w.step, w.ws, c.y, c.x, count(c.ts) AS n
  FROM windows w LEFT JOIN cells c ON c.ts >= w.ws AND c.ts < w.ws + to_seconds(w.step)
  GROUP BY ALL
)
SELECT CAST(step AS BIGINT) AS step, ws AS window_start, count(y) AS cells, CAST(sum(n) AS BIGINT) AS n
FROM counted GROUP BY step, ws
