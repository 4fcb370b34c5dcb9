-- Stays: maximal runs of a user's consecutive clean pings in one cell with
-- no gap over 300 seconds, numbered by a running count of stay starts.
WITH usable AS (
  SELECT * FROM pings
  WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), clean AS (
  SELECT user_id, ts, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, ts ORDER BY ingest_ts DESC, lat DESC, lon DESC) AS rn
    FROM usable) WHERE rn = 1
), cells AS (
  SELECT user_id, ts,
    CAST(floor(lat * 1000.0) + CASE WHEN lat * 1000.0 - floor(lat * 1000.0) >= 0.5 THEN 1 ELSE 0 END AS BIGINT) AS y,
    CAST(floor(lon * 1000.0) + CASE WHEN lon * 1000.0 - floor(lon * 1000.0) >= 0.5 THEN 1 ELSE 0 END AS BIGINT) AS x
  FROM clean
), flagged AS (
  SELECT *,
    CASE WHEN lag(ts) OVER w IS NULL OR lag(y) OVER w <> y OR lag(x) OVER w <> x
           OR date_diff('second', lag(ts) OVER w, ts) > 300 THEN 1 ELSE 0 END AS starts
  FROM cells WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS stay
  FROM flagged
)
SELECT user_id, min(y) / 1000.0 AS lat, min(x) / 1000.0 AS lon, min(ts) AS start_ts, max(ts) AS end_ts,
  date_diff('second', min(ts), max(ts)) AS seconds, count(*) AS pings
FROM numbered GROUP BY user_id, stay
