-- Uses: build_splits
SELECT DISTINCT owner_id, order_id, order_total, memo FROM build_splits
