SELECT database_name, schema_name, table_name, column_name, table_name_pk, fk_values, pk_values, shared_values,
       orphan_cells, shared_values / nullif(fk_values, 0) AS containment
FROM (${compared_name_matches})
