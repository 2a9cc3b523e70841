SELECT * FROM (${flagged_columns})
WHERE column_name ILIKE '%id' AND lower(database_name) = 'hubcore' AND lower(schema_name) = 'telemetry'
  AND lower(table_name) IN ('scanping', 'scantype', 'signalband', 'nosuchtable')
ORDER BY ALL
