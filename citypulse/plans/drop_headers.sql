-- Raw lines without the substring 'lat'.
SELECT path, line_no, line FROM track_lines WHERE NOT contains(line, 'lat')
