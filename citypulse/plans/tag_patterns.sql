-- Frequent tag sets at support 0.2 over the tag-line baskets.
WITH RECURSIVE s AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
    ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS l FROM tag_lines
), baskets AS (SELECT line_id, list_distinct(l) AS items FROM s),
need AS (SELECT CAST(ceil(0.2 * CAST(count(*) AS DOUBLE)) AS BIGINT) AS k FROM baskets),
f1k AS (SELECT t.c AS item, count(*) AS freq FROM baskets b, unnest(b.items) t(c) GROUP BY t.c HAVING count(*) >= (SELECT k FROM need)),
sets(items, last, freq) AS (
  SELECT [item], item, freq FROM f1k
  UNION ALL
  SELECT c.items, c.last, c.freq FROM (
    SELECT list_append(s.items, f.item) AS items, f.item AS last,
      (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, list_append(s.items, f.item))) AS freq
    FROM sets s JOIN f1k f ON f.item > s.last
  ) c WHERE c.freq >= (SELECT k FROM need)
)
SELECT items, freq AS frequency FROM sets
