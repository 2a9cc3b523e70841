-- The wording of error_text is open, so it is left out.
WITH profile AS (${freight_profile}),
requests (table_name, column_name) AS (
    VALUES ('shipments', 'shipment_id'), ('shipments', 'haulier_id'), ('shipments', 'old_system_id'),
           ('shipments', 'gone_id'), ('hauliers', 'licence_id'), ('trailer_types', 'axle_class_id'),
           ('retired_table', 'retired_id')
)
SELECT table_name, column_name, (SELECT max(total_rows) FROM profile WHERE table_name = r.table_name) AS total_rows,
       distinct_values, distinct_values IS NULL AS failed
FROM requests r LEFT JOIN profile USING (table_name, column_name)
