-- The classified keys, with whether they have an entry and whether one has a payload.
SELECT k.*, filled IS NOT NULL AS curated, filled IS TRUE AS mapped
FROM (${classified_keys}) k LEFT JOIN (
    SELECT database_pk, schema_pk, table_pk, pk_name_id,
           bool_or(coalesce(data_to_add_into_pipeline, '') <> '') AS filled
    FROM relationships GROUP BY ALL
) ON database_pk = database_name_pk AND schema_pk = schema_name_pk AND table_pk = table_name_pk
 AND pk_name_id = column_name_pk
