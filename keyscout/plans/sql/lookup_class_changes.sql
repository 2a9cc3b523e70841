WITH merged AS MATERIALIZED (${upsert_profile})
SELECT database_name_pk, schema_name_pk, table_name_pk, column_name_pk,
       old.lookup_class AS old_class, old.is_lookup_flag AS old_flag, old.pk_lookup_score AS old_score,
       new.lookup_class AS new_class, new.is_lookup_flag AS new_flag, new.pk_lookup_score AS new_score
FROM (${classified_keys}) old
FULL JOIN (WITH stored_profile AS (SELECT * FROM merged) SELECT * FROM (${classified_keys})) new
    USING (database_name_pk, schema_name_pk, table_name_pk, column_name_pk)
WHERE old_class IS DISTINCT FROM new_class OR old_flag IS DISTINCT FROM new_flag
