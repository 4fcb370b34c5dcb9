-- Current payloads, as written sorted and read back.
WITH current AS (
  SELECT row_key, arg_max(value, write_ts) AS data FROM ping_cells
  WHERE family = 'data' AND qualifier = '' GROUP BY row_key
) SELECT row_key, data AS value FROM current
