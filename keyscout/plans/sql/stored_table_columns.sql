SELECT table_name, column_name, ordinal_position::INT AS ordinal,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       column_name ILIKE '%id' AS is_key_like, (ordinal_position = 1)::BIGINT AS is_pk
FROM information_schema.columns WHERE table_name IN ('shipments', 'hauliers', 'trailer_types')
