SELECT database_name, schema_name, table_name, column_name, measure_name, load_ts, new_value,
       lag(load_ts) OVER series AS old_load_ts, lag(new_value) OVER series AS old_value
FROM (${conform_staged_profiles}) UNPIVOT (new_value FOR measure_name IN (total_rows, distinct_values))
WHERE new_value >= 0
WINDOW series AS (PARTITION BY database_name, schema_name, table_name, column_name, measure_name ORDER BY load_ts)
QUALIFY new_value <> old_value AND (new_value >= 2 * old_value::HUGEINT OR 2 * new_value::HUGEINT <= old_value)
