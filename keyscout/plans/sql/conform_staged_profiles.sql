WITH typed AS (
    SELECT DISTINCT database_name, schema_name, table_name, column_name,
           try_cast(regexp_extract(is_pk, whole, 1) AS BIGINT) AS is_pk,
           try_cast(regexp_extract(total_rows, whole, 1) AS BIGINT) AS total_rows,
           try_cast(regexp_extract(distinct_values, whole, 1) AS BIGINT) AS distinct_values, load_ts
    FROM (SELECT *, '^ *([+-]?[0-9]+)(\.0+)? *$' AS whole FROM staged_profiles)
    WHERE database_name IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL AND column_name IS NOT NULL
)
SELECT * FROM typed
QUALIFY count(*) OVER (PARTITION BY database_name, schema_name, table_name, column_name, load_ts) = 1
