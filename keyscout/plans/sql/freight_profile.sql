-- The profile of the three freight tables.
WITH counts AS (
    SELECT 'shipments' AS table_name, count(*) AS total_rows, count(DISTINCT COLUMNS('id$')) FROM shipments
    UNION ALL BY NAME
    SELECT 'hauliers' AS table_name, count(*) AS total_rows, count(DISTINCT COLUMNS('id$')) FROM hauliers
    UNION ALL BY NAME
    SELECT 'trailer_types' AS table_name, count(*) AS total_rows, count(DISTINCT COLUMNS('id$')) FROM trailer_types
)
SELECT table_name, column_name, (column_name = rtrim(table_name, 's') || '_id')::BIGINT AS is_pk,
       total_rows, distinct_values
FROM counts UNPIVOT (distinct_values FOR column_name IN (COLUMNS('id$')))
