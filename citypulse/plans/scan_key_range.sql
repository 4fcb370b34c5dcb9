-- Current payloads of one day's keys.
WITH current AS (
  SELECT row_key, arg_max(value, write_ts) AS data FROM ping_cells
  WHERE family = 'data' AND qualifier = '' GROUP BY row_key
) SELECT row_key, data FROM current WHERE row_key >= '2029-04-03 00:00:00' AND row_key < '2029-04-04 00:00:00'
