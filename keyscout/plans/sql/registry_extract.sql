SELECT source_type, table_type, database_name, schema_name, table_name FROM (${parsed_feeds})
