-- Latest version of every attribute.
WITH latest AS (
  SELECT row_key, family, qualifier, arg_max(value, write_ts) AS value, max(write_ts) AS write_ts
  FROM ping_cells GROUP BY row_key, family, qualifier
) SELECT * FROM latest
