-- Quoted CSV lines keyed, with the first reject reason that applies.
WITH src AS (
  SELECT path, line_no, line, regexp_matches(line, '^(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*$') AS ok FROM track_csv_lines WHERE NOT contains(line, 'lat')
), masked AS (
  SELECT path, line_no, ok,
    array_to_string(list_transform(string_split(line, '"'), lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), '"') AS m
  FROM src
), split AS (
  SELECT path, line_no, ok,
    CASE WHEN ok THEN list_transform(string_split(m, ','),
      lambda p: replace(CASE WHEN len(p) >= 2 AND starts_with(p, '"') AND suffix(p, '"') THEN replace(p[2:len(p)-1], '""', '"') ELSE p END, chr(1), ',')) END AS f
  FROM masked
), judged AS (
  SELECT *, CASE WHEN NOT ok THEN 'parse_error' WHEN len(f) < 8 THEN 'missing_fields' WHEN f[1] = '' THEN 'empty_latitude' END AS reject_reason
  FROM split
)
SELECT path, line_no,
  CASE WHEN reject_reason IS NULL THEN f[5] || f[8] END AS row_key,
  CASE WHEN reject_reason IS NULL THEN f[1] || ';' || f[2] || ';' || f[5] || ';' || f[8] END AS payload,
  reject_reason
FROM judged
