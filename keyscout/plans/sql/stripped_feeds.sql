-- The database feeds with outer Unicode white space removed from their names.
SELECT source_config, enabled, is_object,
       regexp_replace(database_name, padding, '', 'g') AS database_name,
       regexp_replace(schema_name, padding, '', 'g') AS schema_name,
       regexp_replace(table_name, padding, '', 'g') AS table_name
FROM (SELECT *, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$' AS padding FROM (${parsed_feeds}))
