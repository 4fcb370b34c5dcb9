-- Whole rows whose current meta/device is 'gx-07' or absent.
WITH cur AS (
  SELECT row_key, arg_max(value, write_ts) AS v FROM ping_cells WHERE family = 'meta' AND qualifier = 'device' GROUP BY row_key
)
SELECT * FROM ping_cells WHERE row_key NOT IN (SELECT row_key FROM cur WHERE v IS DISTINCT FROM 'gx-07')
