-- Comma-separated tokens over all CSV lines, trailing empty tokens dropped.
SELECT token, count(*) AS n FROM (SELECT unnest((CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END)) AS token FROM track_csv_lines) GROUP BY token
