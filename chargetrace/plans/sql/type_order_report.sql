-- Uses: shipments
SELECT * EXCLUDE (loaded_at) FROM shipments
