WITH keys AS (
    SELECT database_pk, schema_pk, table_pk, pk_name_id, list(DISTINCT names) AS sets FROM (${payload_sets})
    WHERE database_pk || schema_pk || table_pk || pk_name_id IS NOT NULL AND len(names) > 0 GROUP BY ALL
)
SELECT * EXCLUDE (sets), len(sets) AS variants,
       array_to_string(list_sort(list_distinct(flatten(sets))), ',') AS all_columns,
       coalesce(array_to_string(list_sort(list_reduce(sets, lambda a, b: list_intersect(a, b))), ','), '')
           AS common_columns
FROM keys WHERE len(sets) > 1
