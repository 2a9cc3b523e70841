WITH spelt AS (SELECT [database_name, schema_name, table_name, column_name] AS names FROM catalog_columns),
known AS (SELECT [lower(name) FOR name IN names] FROM spelt),
keys AS (
    SELECT [lower(database_name), lower(schema_name), lower(table_name), lower(column_name)]
    FROM (${declared_primary_keys})
), links AS (
    SELECT database_fk, schema_fk, table_fk, column_fk, database_pk, schema_pk, table_pk, pk_name_id,
           [database_fk, schema_fk, table_fk, column_fk] AS fk, [database_pk, schema_pk, table_pk, pk_name_id] AS pk,
           count(*) AS entries
    FROM relationships GROUP BY ALL
)
SELECT * EXCLUDE (fk, pk),
       CASE WHEN list_count(fk || pk) < 8 THEN 'incomplete'
            WHEN [lower(name) FOR name IN fk] NOT IN (FROM known) THEN 'unknown_fk_column'
            WHEN [lower(name) FOR name IN pk] NOT IN (FROM known) THEN 'unknown_pk_column'
            WHEN [lower(name) FOR name IN pk] NOT IN (FROM keys) THEN 'not_primary_key'
            WHEN fk NOT IN (FROM spelt) OR pk NOT IN (FROM spelt) THEN 'wrong_case'
            ELSE 'ok' END AS verdict
FROM links
