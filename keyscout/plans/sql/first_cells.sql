-- Each record's value in each of its columns: that of the first cell with the name.
SELECT * FROM (${landed_cells}) QUALIFY row_number() OVER (PARTITION BY record_id, column_name ORDER BY place) = 1
