WITH marked AS (
    SELECT *, [is_pk, total_rows, distinct_values] IS DISTINCT FROM lag([is_pk, total_rows, distinct_values])
        OVER (PARTITION BY database_name, schema_name, table_name, column_name ORDER BY load_ts) AS is_change
    FROM (${conform_staged_profiles})
), numbered AS (
    SELECT *, sum(is_change::INT)
        OVER (PARTITION BY database_name, schema_name, table_name, column_name ORDER BY load_ts) AS version
    FROM marked
)
SELECT database_name, schema_name, table_name, column_name, is_pk, total_rows, distinct_values,
       min(load_ts) AS valid_from,
       lead(min(load_ts)) OVER (PARTITION BY database_name, schema_name, table_name, column_name ORDER BY version)
           AS valid_to,
       count(*) AS measurements
FROM numbered GROUP BY database_name, schema_name, table_name, column_name, is_pk, total_rows, distinct_values, version
