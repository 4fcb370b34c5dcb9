-- Rules between co-visited cells over the whole table.
WITH RECURSIVE usable AS (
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
), grouped AS (SELECT 0 AS g, user_id, y, x, 0.05 AS sup FROM cells
), baskets AS (
  SELECT g, user_id, list(DISTINCT {'y': y, 'x': x}) AS items, any_value(sup) AS sup FROM grouped GROUP BY g, user_id
), sizes AS (
  SELECT g, CAST(ceil(CAST(any_value(sup) AS DOUBLE) * CAST(count(*) AS DOUBLE)) AS BIGINT) AS need FROM baskets GROUP BY g
), f1 AS (
  SELECT b.g, t.c AS item, count(*) AS freq FROM baskets b, unnest(b.items) t(c) GROUP BY b.g, t.c
), f1k AS (
  SELECT f1.g, f1.item, f1.freq FROM f1 JOIN sizes USING (g) WHERE f1.freq >= sizes.need
), sets(g, items, last, freq) AS (
  SELECT g, [item], item, freq FROM f1k
  UNION ALL
  SELECT c.g, c.items, c.last, c.freq FROM (
    SELECT s.g, list_append(s.items, f.item) AS items, f.item AS last,
      (SELECT count(*) FROM baskets b WHERE b.g = s.g AND list_has_all(b.items, list_append(s.items, f.item))) AS freq,
      (SELECT z.need FROM sizes z WHERE z.g = s.g) AS need
    FROM sets s JOIN f1k f ON f.g = s.g AND f.item > s.last
  ) c WHERE c.freq >= c.need
), coords AS (
  SELECT g, items, freq, list_transform(items, lambda c: {'latitude': c.y / 1000.0, 'longitude': c.x / 1000.0}) AS cs FROM sets
), rules AS (
  SELECT i.g, list_transform(a.items, lambda c: {'latitude': c.y / 1000.0, 'longitude': c.x / 1000.0}) AS antecedent,
    [{'latitude': t.cc.y / 1000.0, 'longitude': t.cc.x / 1000.0}] AS consequent,
    CAST(i.freq AS DOUBLE) / CAST(a.freq AS DOUBLE) AS confidence
  FROM sets i, unnest(i.items) t(cc), sets a
  WHERE len(i.items) >= 2 AND a.g = i.g AND a.items = list_filter(i.items, lambda e: e <> t.cc)
)
SELECT antecedent, consequent, confidence FROM rules WHERE confidence >= 0.8
