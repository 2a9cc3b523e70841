-- One row per shipment and key-like column, with the value as text.
SELECT * FROM (SELECT shipment_id AS shipment, COLUMNS('id$')::VARCHAR FROM shipments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('id$')))
