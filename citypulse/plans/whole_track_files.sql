-- Each file whole, every line followed by a newline.
SELECT path, string_agg(line || chr(10), '' ORDER BY line_no) AS text, count(*) AS n_lines
FROM track_lines GROUP BY path
