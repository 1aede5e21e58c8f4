"""Select the input transactions for each job."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.functions import transactions
from chargetrace.functions.money import to_currency
from chargetrace.keys import OWNER_KEY, TRANSACTION_KEY
from chargetrace.operators.skew import skew_join


def since_dates(orders: DataFrame, margin_days: int = 7) -> DataFrame:
    """Compute each owner's ``since_date``: the earliest order date minus a margin for charges posted early."""
    return orders.groupBy(*OWNER_KEY).agg(
        F.date_sub(F.min("order_date"), margin_days).alias("since_date")
    )


def filter_ledger_since(ledger: DataFrame, since: DataFrame | date) -> DataFrame:
    """Return transactions on or after a fixed date, or a per-owner date from ``since_dates``."""
    if isinstance(since, date):
        return ledger.where(F.col("txn_date") >= since)
    return skew_join(
        ledger, since, OWNER_KEY, "left_semi", F.col("txn_date") >= F.col("since_date")
    )


def filter_trailing_days(
    df: DataFrame,
    date_column: str,
    as_of: date,
    lookback_days: int,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows dated after ``as_of`` minus ``lookback_days``, including the boundary date if ``inclusive``."""
    start_date = as_of - timedelta(
        days=lookback_days if inclusive else lookback_days - 1
    )
    return df.where(F.col(date_column) >= start_date)


def shop_transactions(ledger: DataFrame, account_pattern: str) -> DataFrame:
    """Return all transactions on the shop's accounts."""
    return ledger.where(transactions.on_shop_account(account_pattern))


def shop_activity(ledger: DataFrame, account_pattern: str) -> DataFrame:
    """Return purchases and refunds on the shop's accounts, excluding card payment transfers."""
    return shop_transactions(ledger, account_pattern).where(~transactions.is_transfer())


def shop_outflows(ledger: DataFrame, account_pattern: str) -> DataFrame:
    """Return purchases on the shop's accounts."""
    return shop_activity(ledger, account_pattern).where(F.col("amount") < 0)


def pending_charges(ledger: DataFrame, account_pattern: str) -> DataFrame:
    """Return unapproved transactions on the shop's accounts, regardless of amount."""
    return ledger.where(transactions.is_pending(account_pattern))


def uncategorized_charges(ledger: DataFrame, account_pattern: str) -> DataFrame:
    """Return uncategorized, non-transfer transactions on the shop's accounts, regardless of approval status."""
    return ledger.where(transactions.is_uncategorized(account_pattern))


def non_transfer_charges(ledger: DataFrame, account: str) -> DataFrame:
    """Return unapproved transactions on one account whose payee name is null or does not indicate a transfer."""
    return ledger.where(transactions.is_card_purchase(account))


def charges_excluding_payee(ledger: DataFrame, account: str, payee: str) -> DataFrame:
    """Return unapproved transactions on one account, excluding the given payee."""
    return ledger.where(
        transactions.is_open_on(account) & ~F.col("payee_name").eqNullSafe(payee)
    )


def review_view(ledger: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select the key, date, ``extra_columns``, memo and amount ``spent`` in currency units for manual review."""
    return ledger.select(
        *TRANSACTION_KEY,
        "txn_date",
        *extra_columns,
        "memo",
        to_currency(F.col("amount")).alias("spent")
    )


def awaiting_review(ledger: DataFrame, as_of: date, lookback_days: int) -> DataFrame:
    """Return the ``review_view`` of unapproved transactions on all accounts since ``as_of`` minus ``lookback_days``."""
    recent = filter_trailing_days(ledger, "txn_date", as_of, lookback_days)
    return review_view(
        recent.where(~F.col("approved")),
        ["payee_name", "account_name", "category_name"],
    )
