-- Each raw line split at its first ';'.
SELECT path, line_no,
  CASE WHEN strpos(line, ';') = 0 THEN line ELSE substr(line, 1, strpos(line, ';') - 1) END AS key,
  CASE WHEN strpos(line, ';') = 0 THEN NULL ELSE substr(line, strpos(line, ';') + 1) END AS rest
FROM track_lines
