-- Current stored payloads decoded into typed pings, or a reject reason.
WITH current AS (
  SELECT row_key, arg_max(value, write_ts) AS data FROM ping_cells
  WHERE family = 'data' AND qualifier = '' GROUP BY row_key
), f AS (SELECT row_key, data, string_split(data, ';') AS f FROM current), t AS (
  SELECT row_key, data, f, (CASE WHEN regexp_full_match(f[1], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(f[1]) AS DOUBLE)) THEN TRY_CAST(trim(f[1]) AS DOUBLE) END) AS lat_v, (CASE WHEN regexp_full_match(f[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(f[2]) AS DOUBLE)) THEN TRY_CAST(trim(f[2]) AS DOUBLE) END) AS lon_v, (CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END) AS ts_v FROM f
), r AS (
  SELECT *, CASE WHEN data IS NULL OR data = '' OR len(f) < 4 THEN 'missing_field'
    WHEN lat_v IS NULL OR lon_v IS NULL THEN 'bad_number' WHEN ts_v IS NULL THEN 'bad_time' END AS reason FROM t
)
SELECT row_key, CASE WHEN reason IS NULL THEN f[4] END AS user_id, CASE WHEN reason IS NULL THEN ts_v END AS ts,
  CASE WHEN reason IS NULL THEN lat_v END AS lat, CASE WHEN reason IS NULL THEN lon_v END AS lon, reason AS reject_reason
FROM r
