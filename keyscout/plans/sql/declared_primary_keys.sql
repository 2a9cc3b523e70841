SELECT DISTINCT database_name, schema_name, table_name, column_name FROM key_constraints WHERE constraint_type = 'PK'
