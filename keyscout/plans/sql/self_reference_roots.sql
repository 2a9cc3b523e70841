WITH RECURSIVE chains AS (
    SELECT shipment_id, if(rebooked_from_id IS NULL, 'rooted', 'dangling') AS state, shipment_id AS root_id,
           0::BIGINT AS hops
    FROM shipments s WHERE NOT EXISTS (SELECT 1 FROM shipments p WHERE p.shipment_id = s.rebooked_from_id)
    UNION ALL
    SELECT s.shipment_id, state, root_id, hops + 1 FROM shipments s JOIN chains c ON s.rebooked_from_id = c.shipment_id
)
SELECT shipment_id, coalesce(state, 'ring') AS chain_state, root_id, hops
FROM shipments LEFT JOIN chains USING (shipment_id)
