"""Join and grouping keys. IDs, order numbers and amounts are scoped to a single owner."""

OWNER_KEY = ["owner_id"]
TRANSACTION_KEY = ["owner_id", "txn_id"]
LINE_KEY = ["owner_id", "line_id"]
SHIPMENT_KEY = ["owner_id", "shipment_id"]
FILE_KEY = ["owner_id", "file_id"]
ORDER_KEY = ["owner_id", "order_id"]
DATED_ORDER_KEY = ["owner_id", "order_id", "order_date"]
AMOUNT_KEY = ["owner_id", "amount"]
# Charges (or shipments) with the same values in these columns have the same matches.
CHARGE_DAY_KEY = ["owner_id", "amount", "txn_date"]
ORDER_DAY_KEY = ["owner_id", "amount", "order_date"]

# Columns that identify a charge in outputs, without and with the transaction date.
CHARGE_KEY = ["owner_id", "txn_id", "amount"]
DATED_CHARGE_KEY = ["owner_id", "txn_id", "txn_date", "amount"]
