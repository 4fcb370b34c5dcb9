-- The current payload with the least row key.
WITH current AS (
  SELECT row_key, arg_max(value, write_ts) AS data FROM ping_cells
  WHERE family = 'data' AND qualifier = '' GROUP BY row_key
) SELECT row_key, data FROM current ORDER BY row_key LIMIT 1
