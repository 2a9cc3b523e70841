SELECT database_name, schema_name, table_name, make_timestamp(epoch_us(created_at))::DATE AS created_on,
       count(*) AS records,
       count(*) FILTER (epoch_us(extracted_at) - epoch_us(created_at) > 86400000000) AS late_records,
       max(extracted_at) AS last_extracted_at
FROM (${landed_records}) WHERE created_at IS NOT NULL GROUP BY ALL
