SELECT database_name_pk, schema_name_pk, table_name_pk, column_name_pk,
       (row_number() OVER (
           PARTITION BY database_name_pk
           ORDER BY round(pk_lookup_score, 9) DESC, schema_name_pk, table_name_pk, column_name_pk
       ))::INT AS place,
       pk_num_fk_columns, pk_lookup_score, lookup_class
FROM (${classified_keys}) WHERE lookup_class <> 'OTHER' QUALIFY place <= 10
