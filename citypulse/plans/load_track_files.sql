-- Typed pings from raw ';' lines: valid lines, one per time-plus-user key, the last line winning.
WITH raw AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS l FROM track_lines WHERE suffix(path, '.csv')
), fields AS (
  SELECT path, line_no, l, string_split(l, ';') AS f FROM raw
), checked AS (
  SELECT path, line_no, l, f,
    CASE WHEN len(f) >= 8 THEN (CASE WHEN regexp_full_match(f[1], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(f[1]) AS DOUBLE)) THEN TRY_CAST(trim(f[1]) AS DOUBLE) END) END AS lat_v,
    CASE WHEN len(f) >= 8 THEN (CASE WHEN regexp_full_match(f[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(f[2]) AS DOUBLE)) THEN TRY_CAST(trim(f[2]) AS DOUBLE) END) END AS lon_v,
    CASE WHEN len(f) >= 8 THEN (CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END) END AS ts_v
  FROM fields
), reasons AS (
  SELECT *, CASE WHEN contains(l, 'lat') THEN 'header'
    WHEN len(f) < 8 THEN 'missing_fields'
    WHEN lat_v IS NULL OR lon_v IS NULL THEN 'bad_number'
    WHEN ts_v IS NULL THEN 'bad_time' END AS reason
  FROM checked
)
SELECT row_key, user_id, ts, lat, lon FROM (
  SELECT f[5] || f[8] AS row_key, f[8] AS user_id, ts_v AS ts, lat_v AS lat, lon_v AS lon,
    row_number() OVER (PARTITION BY f[5] || f[8] ORDER BY path DESC, line_no DESC) AS k
  FROM reasons WHERE reason IS NULL
) WHERE k = 1
