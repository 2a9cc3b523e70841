WITH findings AS (
    SELECT database_name, schema_name, table_name, column_name, unnest([
        if(count(*) OVER (PARTITION BY database_name, schema_name, table_name, column_name) > 1, 'repeated_key', NULL),
        if(is_pk IN (0, 1), NULL, 'bad_role'),
        if(total_rows IS NULL, 'no_row_count', NULL),
        if(distinct_values IS NULL, 'failed_count', NULL),
        if(distinct_values = 0 AND total_rows > 0, 'no_values', NULL),
        if(distinct_values > total_rows, 'distinct_above_total', NULL)
    ]) AS finding
    FROM stored_profile
)
SELECT *, count(*) AS affected_rows FROM findings WHERE finding IS NOT NULL GROUP BY ALL
