SELECT database_name, schema_name, table_name, column_name,
       CASE WHEN c.is_pk IS NULL THEN 'dropped'
            WHEN count(p.load_ts) = 0 AND column_name ILIKE '%id' THEN 'unprofiled'
            WHEN bool_or(p.is_pk <> c.is_pk) THEN 'role_changed' END AS drift,
       c.is_pk AS current_is_pk
FROM stored_profile p FULL JOIN (${flagged_columns}) c USING (database_name, schema_name, table_name, column_name)
WHERE database_name IN (SELECT database_name FROM stored_profile)
GROUP BY database_name, schema_name, table_name, column_name, c.is_pk HAVING drift IS NOT NULL
