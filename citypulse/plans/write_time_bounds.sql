-- Earliest and latest write time.
SELECT min(write_ts) AS min_write_ts, max(write_ts) AS max_write_ts FROM ping_cells
