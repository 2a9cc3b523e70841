WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY database_name, schema_name, table_name, column_name) AS size
    FROM (${value_counts})
), sole_keys AS (
    SELECT * FROM (${declared_primary_keys})
    QUALIFY count(*) OVER (PARTITION BY database_name, schema_name, table_name) = 1
)
SELECT database_name, c.schema_name, c.table_name, c.column_name, k.schema_name AS schema_name_pk,
       k.table_name AS table_name_pk, k.column_name AS column_name_pk,
       c.size AS fk_values, k.size AS pk_values, count(*) AS shared_values
FROM sized c JOIN (SELECT * FROM sized NATURAL JOIN sole_keys) k USING (database_name, cell_value)
WHERE c.column_name ILIKE '%id' AND c.size >= 2
  AND (c.schema_name, c.table_name, c.column_name) <> (k.schema_name, k.table_name, k.column_name)
GROUP BY ALL HAVING 10 * count(*) >= 9 * c.size
