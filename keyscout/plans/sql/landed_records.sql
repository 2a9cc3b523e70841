-- Each record once.
SELECT DISTINCT ON (record_id) * FROM source_records
