-- Each name match between two tables, with all figures on their values.
WITH counts AS (${value_counts}), columns AS (${landed_distinct_counts}),
pairs AS (
    SELECT c.database_name, c.schema_name, c.table_name, c.column_name, k.table_name AS table_name_pk,
           c.distinct_values AS fk_values, coalesce(k.distinct_values, 0) AS pk_values
    FROM columns c JOIN (SELECT * FROM (${declared_primary_keys}) NATURAL LEFT JOIN columns) k
        USING (database_name, schema_name, column_name)
    WHERE c.table_name <> k.table_name
), key_counts AS (SELECT * RENAME (table_name AS table_name_pk, cell_count AS key_cells) FROM counts)
SELECT pairs.*, count(key_cells) AS shared_values,
       coalesce(sum(cell_count) FILTER (key_cells IS NULL), 0)::BIGINT AS orphan_cells,
       coalesce(sum(cell_count * key_cells), 0)::BIGINT AS join_rows,
       coalesce(max(cell_count) FILTER (key_cells IS NOT NULL), 0) AS max_fk_repeats,
       coalesce(max(key_cells), 0) AS max_pk_repeats
FROM pairs LEFT JOIN counts USING (database_name, schema_name, table_name, column_name)
LEFT JOIN key_counts USING (database_name, schema_name, table_name_pk, column_name, cell_value)
GROUP BY ALL
