SELECT shipment_id, haulier_id, trailer_type_id FROM shipments ORDER BY shipment_id LIMIT 10
