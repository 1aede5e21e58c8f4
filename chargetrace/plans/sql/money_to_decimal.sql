-- Uses: shipments
SELECT owner_id, shipment_id, (COLUMNS('.*total.*') * -0.001)::DECIMAL(18, 3) AS "\0" FROM shipments
