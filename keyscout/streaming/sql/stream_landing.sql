SELECT database_name, make_timestamp(epoch_us(extracted_at))::DATE AS extracted_on,
       count(*) FILTER (len(cells) > 0) AS landed_records,
       count(*) FILTER (coalesce(len(cells), 0) = 0) AS quarantined_records,
       coalesce(sum(len(cells)), 0)::BIGINT AS landed_cells
FROM (${landed_records}) GROUP BY ALL
