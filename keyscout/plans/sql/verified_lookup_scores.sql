WITH stored_profile AS MATERIALIZED (${key_profile}),
upheld AS (
    SELECT * FROM (${match_keys})
    ANTI JOIN (SELECT * FROM (${verify_matches_by_value}) WHERE pk_values > 0 AND containment < 0.5)
        USING (database_name, schema_name, table_name, column_name, table_name_pk)
)
SELECT database_name_pk, schema_name_pk, table_name_pk, column_name_pk,
       named.pk_num_fk_columns, named.pk_lookup_score, named.lookup_class,
       verified.pk_num_fk_columns AS verified_fk_columns, verified.pk_lookup_score AS verified_score,
       verified.lookup_class AS verified_class
FROM (${classified_keys}) named
JOIN (WITH matches AS (SELECT * FROM upheld) SELECT * FROM (${match_classes})) verified
    USING (database_name_pk, schema_name_pk, table_name_pk, column_name_pk)
