-- The database feeds with the table address from their configuration.
SELECT source_type, table_type, source_config, enabled, config IS NOT NULL AS is_object,
       CASE WHEN json_type(config, '$.database_name') NOT IN ('OBJECT', 'ARRAY')
            THEN json_extract_string(config, '$.database_name') END AS database_name,
       CASE WHEN json_type(config, '$.schema_name') NOT IN ('OBJECT', 'ARRAY')
            THEN json_extract_string(config, '$.schema_name') END AS schema_name,
       CASE WHEN json_type(config, '$.table_name') NOT IN ('OBJECT', 'ARRAY')
            THEN json_extract_string(config, '$.table_name') END AS table_name
FROM (
    SELECT *, CASE WHEN json_valid(source_config) AND regexp_matches(source_config, '^\s*\{')
                   THEN source_config END AS config
    FROM registry
    WHERE source_type = 'sqlserver' AND table_type = 'extraction'
)
