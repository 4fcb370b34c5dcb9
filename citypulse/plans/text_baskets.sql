-- Tag lines as baskets of distinct tags in first-occurrence order.
WITH s AS (SELECT line_id, (CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS l FROM tag_lines)
SELECT line_id, list_filter(l, lambda t, i: list_position(l, t) = i) AS items FROM s
