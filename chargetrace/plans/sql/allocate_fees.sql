-- Uses: lines, order_totals
WITH portions AS (
    SELECT owner_id, order_id, line_id, item_total, adjustment, abs(adjustment)::HUGEINT * -item_total AS weighted,
        -sum(item_total) OVER (PARTITION BY owner_id, order_id) AS paid
    FROM lines JOIN order_totals USING (owner_id, order_id)
    WHERE adjustment IS NOT NULL AND item_total < 0
), queued AS (
    SELECT *, row_number() OVER (whole ORDER BY weighted % paid DESC, line_id) AS place,
        abs(adjustment) - sum(weighted // paid) OVER whole AS leftover
    FROM portions
    WINDOW whole AS (PARTITION BY owner_id, order_id)
)
SELECT owner_id, order_id, line_id, item_total,
    (sign(adjustment) * (weighted // paid + (place <= leftover)::INT))::BIGINT AS fee_share,
    item_total + fee_share AS full_cost
FROM queued
