"""Input schemas, defined as mappings from column name to Spark type."""

from collections.abc import Mapping

SPLITS_TYPE = "array<struct<amount: bigint, memo: string>>"

ITEM_CELLS = (
    "order_date",
    "order_id",
    "title",
    "category",
    "quantity",
    "item_subtotal",
    "item_subtotal_tax",
    "item_total",
)
ORDER_CELLS = (
    "order_date",
    "order_id",
    "shipment_date",
    "subtotal",
    "shipping_charge",
    "total_promotions",
    "tax_charged",
    "total_charged",
)

TRANSACTION_FIELDS = {
    "txn_id": "string",
    "txn_date": "date",
    "amount": "bigint",
    "payee_name": "string",
    "account_name": "string",
    "category_id": "string",
    "category_name": "string",
    "memo": "string",
    "approved": "boolean",
    "flag_color": "string",
    "transfer_transaction_id": "string",
    "subtransactions": SPLITS_TYPE,
}
# Maps column names to the ledger service's JSON field names where they differ.
SERVICE_FIELD_NAMES = {"txn_id": "id", "txn_date": "date"}

TABLE_SCHEMAS = {
    "item_report": {
        "line_id": "bigint",
        "owner_id": "bigint",
        **dict.fromkeys(ITEM_CELLS, "string"),
        "loaded_at": "timestamp_ntz",
    },
    "order_report": {
        "shipment_id": "bigint",
        "owner_id": "bigint",
        **dict.fromkeys(ORDER_CELLS, "string"),
        "loaded_at": "timestamp_ntz",
    },
    "ledger_txns": {
        "owner_id": "bigint",
        **TRANSACTION_FIELDS,
        "loaded_at": "timestamp_ntz",
    },
    "report_files": {
        "file_id": "bigint",
        "owner_id": "bigint",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "ledger_responses": {
        "response_id": "bigint",
        "owner_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "since_date": "date",
        "http_status": "int",
        "json_text": "string",
    },
    "ledger_edits": {
        "edit_id": "bigint",
        "owner_id": "bigint",
        "txn_id": "string",
        "field_name": "string",
        "new_value": "string",
        "edited_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "confirmed_matches": {
        "txn_id": "string",
        "owner_id": "bigint",
        "order_id": "string",
        "confirmed_at": "timestamp_ntz",
    },
    "budget_categories": {
        "category_id": "string",
        "category_name": "string",
        "group_name": "string",
    },
    "gift_card_payments": {
        "payment_id": "bigint",
        "owner_id": "bigint",
        "order_id": "string",
        "gift_amount": "string",
        "loaded_at": "timestamp_ntz",
    },
    "charge_reviews": {
        "txn_id": "string",
        "owner_id": "bigint",
        "disputed": "boolean",
        "reviewed_at": "timestamp_ntz",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
