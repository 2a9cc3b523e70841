SELECT c.*, total_rows
FROM (${flagged_columns}) c LEFT JOIN (${stated_row_counts}) USING (database_name, schema_name, table_name)
WHERE column_name ILIKE '%id' AND EXISTS (
    SELECT 1 FROM (${registry_targets}) t
    WHERE lower(t.database_name) = lower(c.database_name) AND lower(t.schema_name) = lower(c.schema_name)
      AND lower(t.table_name) = lower(c.table_name)
)
