WITH staged AS (
    SELECT *, count(*) OVER (PARTITION BY database_name, schema_name, table_name, column_name) AS versions
    FROM (${profile_versions}) QUALIFY valid_to IS NULL
), compared AS (
    SELECT database_name, schema_name, table_name, column_name, old, new,
           new.versions IS NOT NULL AND (
               old.load_ts IS NULL OR new.versions > 1 OR [old.is_pk, old.total_rows, old.distinct_values]
                   IS DISTINCT FROM [new.is_pk, new.total_rows, new.distinct_values]
           ) AS is_changed
    FROM stored_profile old FULL JOIN staged new USING (database_name, schema_name, table_name, column_name)
)
SELECT database_name, schema_name, table_name, column_name,
       if(is_changed, new.is_pk, old.is_pk) AS is_pk,
       if(is_changed, new.total_rows, old.total_rows) AS total_rows,
       if(is_changed, new.distinct_values, old.distinct_values) AS distinct_values,
       if(is_changed, new.valid_from, old.load_ts) AS load_ts
FROM compared
