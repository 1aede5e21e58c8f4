-- Uses: report_records
SELECT file_id, record_no, owner_id, order_id, order_date, shipment_date, subtotal, shipping_charge, total_promotions,
    tax_charged, total_charged
FROM report_records
WHERE file_kind = 'orders' AND NOT broken
