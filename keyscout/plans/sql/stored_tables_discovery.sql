WITH profile AS (
    SELECT *, column_name AS match_name,
           (ends_with(table_name, '_types') OR regexp_matches(column_name, '(type|code|status)_id$'))::BIGINT
               AS name_score
    FROM (${freight_profile})
)
SELECT * FROM (${one_schema_lookups})
