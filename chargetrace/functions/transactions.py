"""Predicates and derived columns for ledger transactions. None of them evaluates to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ledger's built-in category names and its payee name for transfers.
UNCATEGORIZED = "Uncategorized"
SPLIT = "Split"
TRANSFER_PAYEE = "Transfer"


def on_shop_account(account_pattern: str) -> Column:
    """Check whether the account name matches the shop account pattern."""
    return F.col("account_name").rlike(account_pattern)


def is_transfer() -> Column:
    """Check whether the ledger links the transaction to the other leg of a transfer."""
    return F.col("transfer_transaction_id").isNotNull()


def has_transfer_payee() -> Column:
    """Check whether the payee name indicates a transfer, even if no other leg is linked."""
    return F.col("payee_name").isNotNull() & F.col("payee_name").contains(
        TRANSFER_PAYEE
    )


def is_pending(account_pattern: str) -> Column:
    """Check whether the transaction is unapproved and on a shop account."""
    return on_shop_account(account_pattern) & ~F.col("approved")


def is_uncategorized(account_pattern: str) -> Column:
    """Check whether the transaction is uncategorized, on a shop account and not a transfer."""
    return (
        on_shop_account(account_pattern)
        & F.col("category_name").eqNullSafe(UNCATEGORIZED)
        & ~is_transfer()
    )


def is_open_on(account: str) -> Column:
    """Check whether the transaction is unapproved and its account name equals ``account``."""
    return (F.col("account_name") == account) & ~F.col("approved")


def is_card_purchase(account: str) -> Column:
    """Check whether the transaction is unapproved, is on ``account`` and has a null or non-transfer payee."""
    return is_open_on(account) & ~has_transfer_payee()


def subtransactions_or_empty() -> Column:
    """Return ``subtransactions``, replacing null with an empty array."""
    return F.coalesce("subtransactions", F.array())


def split_count() -> Column:
    """Count a transaction's splits."""
    return F.size(subtransactions_or_empty()).alias("split_count")


def split_total() -> Column:
    """Sum a transaction's non-null split amounts."""
    amounts = F.array_compact(subtransactions_or_empty()["amount"])
    return F.aggregate(
        amounts, F.lit(0).cast("bigint"), lambda acc, amount: acc + amount
    ).alias("split_total")
