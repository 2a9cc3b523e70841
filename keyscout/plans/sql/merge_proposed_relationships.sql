WITH proposals AS (
    SELECT DISTINCT database_name AS database_fk, schema_name AS schema_fk, table_name AS table_fk,
           column_name AS column_fk, database_name_pk AS database_pk, schema_name_pk AS schema_pk,
           table_name_pk AS table_pk, column_name_pk AS pk_name_id,
           max(total_rows_pk) OVER (PARTITION BY database_name_pk, schema_name_pk, table_name_pk, column_name_pk)
               AS row_count
    FROM (${classify_lookups}) WHERE lookup_class <> 'OTHER' AND table_name <> table_name_pk
), layouts AS (
    SELECT database_name AS database_pk, schema_name AS schema_pk, table_name AS table_pk, count(*) AS width,
           string_agg(column_name, ',' ORDER BY ordinal, column_name) AS columns_name
    FROM catalog_columns GROUP BY ALL
)
SELECT p.* EXCLUDE (row_count),
       (SELECT min(constraint_name) FROM key_constraints
        WHERE constraint_type = 'PK' AND database_name = p.database_pk AND schema_name = p.schema_pk
          AND table_name = p.table_pk AND column_name = p.pk_name_id) AS pk_name,
       row_count, coalesce(width, 0) AS column_count, columns_name, TIMESTAMPTZ '2025-04-01 00:00:00+00' AS created_at
FROM proposals p LEFT JOIN layouts USING (database_pk, schema_pk, table_pk)
WHERE NOT EXISTS (
    SELECT 1 FROM relationships r
    WHERE lower(r.database_fk) = lower(p.database_fk) AND lower(r.schema_fk) = lower(p.schema_fk)
      AND lower(r.table_fk) = lower(p.table_fk) AND lower(r.column_fk) = lower(p.column_fk)
      AND lower(r.database_pk) = lower(p.database_pk) AND lower(r.schema_pk) = lower(p.schema_pk)
      AND lower(r.table_pk) = lower(p.table_pk) AND lower(r.pk_name_id) = lower(p.pk_name_id)
)
