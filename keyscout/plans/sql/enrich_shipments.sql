SELECT shipment_id, s.trailer_type_id, s.haulier_id, short_code, caption, haulier_name,
       (s.trailer_type_id IS DISTINCT FROM t.trailer_type_id)::INT + (s.haulier_id IS DISTINCT FROM h.haulier_id)::INT
           AS unresolved
FROM shipments s
LEFT JOIN trailer_types t ON t.trailer_type_id = s.trailer_type_id
LEFT JOIN hauliers h ON h.haulier_id = s.haulier_id
