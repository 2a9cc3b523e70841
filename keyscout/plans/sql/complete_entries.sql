-- The curated entries that have all eight names of a link.
SELECT * FROM relationships
WHERE database_fk || schema_fk || table_fk || column_fk || database_pk || schema_pk || table_pk || pk_name_id
    IS NOT NULL
