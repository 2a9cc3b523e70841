WITH early_records AS (SELECT * FROM source_records WHERE extracted_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'),
march AS (WITH source_records AS (SELECT * FROM early_records) SELECT * FROM (${key_profile}))
SELECT april.* REPLACE (
    CASE WHEN april.distinct_values IS DISTINCT FROM march.distinct_values THEN april.load_ts
         ELSE TIMESTAMPTZ '2025-03-01 00:00:00+00' END AS load_ts
)
FROM (${key_profile}) april JOIN march USING (database_name, schema_name, table_name, column_name)
