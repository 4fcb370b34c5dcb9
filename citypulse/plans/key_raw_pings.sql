-- Raw '.csv' lines keyed by time plus user, with the stored payload.
WITH f AS (
  SELECT path, line_no, string_split(regexp_replace(line, '\r$', ''), ';') AS f
  FROM track_lines WHERE suffix(path, '.csv') AND NOT contains(line, 'lat')
)
SELECT path, line_no,
  CASE WHEN len(f) >= 8 THEN f[5] || f[8] END AS row_key,
  CASE WHEN len(f) >= 8 THEN f[1] || ';' || f[2] || ';' || f[5] || ';' || f[8] END AS payload
FROM f
