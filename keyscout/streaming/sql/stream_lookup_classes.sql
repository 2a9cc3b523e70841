WITH stored_profile AS MATERIALIZED (${stream_profile_upsert})
SELECT database_name_pk, schema_name_pk, table_name_pk, column_name_pk, pk_num_fk_columns, pk_size_class,
       pk_lookup_score, is_lookup_flag, lookup_class
FROM (${classified_keys})
