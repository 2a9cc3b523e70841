SELECT database_name, schema_name, table_name, column_name, table_name_pk, join_rows, max_fk_repeats, max_pk_repeats,
       if(join_rows = 0, 'none', if(max_fk_repeats > 1, 'N:', '1:') || if(max_pk_repeats > 1, 'N', '1')) AS join_shape
FROM (${compared_name_matches})
