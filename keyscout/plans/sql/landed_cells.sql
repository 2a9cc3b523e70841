-- One row per named cell of each record.
SELECT record_id, database_name, schema_name, table_name, extracted_at, place, cell.column_name, cell.cell_value
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM (${landed_records}))
WHERE cell.column_name IS NOT NULL
