-- Lines of files whose name contains '.csv', carriage return removed.
SELECT path, line_no, regexp_replace(line, '\r$', '') AS line FROM track_lines
WHERE contains(regexp_extract(path, '([^/]*)$', 1), '.csv')
