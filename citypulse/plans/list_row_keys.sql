-- One row key per stored cell version.
SELECT row_key FROM ping_cells
