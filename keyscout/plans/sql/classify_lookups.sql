SELECT m.*, pk_num_fk_columns, pk_size_class, pk_name_score, pk_avg_fk_ratio, pk_lookup_score,
       is_lookup_flag IS TRUE AS is_lookup_flag, coalesce(lookup_class, 'OTHER') AS lookup_class
FROM (${match_keys}) m
LEFT JOIN (${classified_keys}) USING (database_name_pk, schema_name_pk, table_name_pk, column_name_pk)
