"""Business rule configuration shared across jobs."""

from dataclasses import dataclass, field
from datetime import date
from typing import Any

from chargetrace.errors import InputError

# Subsets of the candidate pool are encoded as bitmasks in a signed 64-bit integer.
MAX_POOL_SIZE = 62


def _rule_field(default: Any, description: str) -> Any:
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Rules:
    """Configuration for shop account filters, reference dates and matching tolerances."""

    account_pattern: str = _rule_field(
        "SHOP", "regular expression found in the name of every shop account"
    )
    card_account: str = _rule_field(
        "SHOP Card",
        "exact name of the card whose charges the combination search explains",
    )
    excluded_payee: str = _rule_field(
        "Audio Club", "subscription on the card that never has an order"
    )
    as_of: date = _rule_field(date(2021, 6, 30), "the day that counts as today")
    listing_since: date = _rule_field(
        date(2021, 1, 1), "first day of the card's charge listing"
    )
    learn_before: date = _rule_field(
        date(2021, 4, 1), "models learn from days before this one and predict the rest"
    )
    recent_days: int = _rule_field(
        40, "a charge this many days before the as-of day is still recent"
    )
    margin_days: int = _rule_field(
        7,
        "days before an owner's first order from which memo and split jobs take charges",
    )
    band_margin_days: int = _rule_field(10, "the same margin for the date-band job")
    band_days: int = _rule_field(
        5, "most days between an order and its charge in date-band matching"
    )
    refund_days: int = _rule_field(90, "most days between an order and its refund")
    near_miss_milliunits: int = _rule_field(
        100, "largest difference in amount that counts as a near miss"
    )
    pool_size: int = _rule_field(
        30, "number of newest lines that the combination search draws from"
    )
    max_set_size: int = _rule_field(3, "most lines in a suggested combination")
    deep_set_size: int = _rule_field(
        5, "most lines in a combination of the deep search"
    )
    fresh_days: int = _rule_field(
        7, "a pool line ordered fewer days ago than this is marked as fresh"
    )
    lookback_days: int = _rule_field(
        15, "days up to a backlog charge from which its own pool is drawn"
    )
    target_amount: int = _rule_field(
        -105990, "amount, in milliunits, that the single-amount searches look for"
    )
    payload_size: int = _rule_field(1000, "most updates in one JSON document")
    memo_units: str = _rule_field(
        "currency",
        "how memos show the amounts of an order's lines: currency or milliunits",
    )
    early_days: int = _rule_field(
        16, "most days by which a charge may precede the order that jointly explains it"
    )
    late_days: int = _rule_field(56, "most days by which it may follow that order")
    max_categories: int = _rule_field(
        1000, "most categories that a model may learn; each adds 256 KB to every task"
    )

    def __post_init__(self) -> None:
        if not 1 <= self.pool_size <= MAX_POOL_SIZE:
            raise InputError(
                f"pool_size must be from 1 to {MAX_POOL_SIZE}, not {self.pool_size}"
            )
        for name in ("max_set_size", "deep_set_size", "lookback_days", "payload_size"):
            if getattr(self, name) < 1:
                raise InputError(f"{name} must be at least 1")
        for name in (
            "band_days",
            "refund_days",
            "near_miss_milliunits",
            "early_days",
            "late_days",
        ):
            if getattr(self, name) < 0:
                raise InputError(f"{name} must not be negative")
        if self.memo_units not in ("currency", "milliunits"):
            raise InputError(
                f"memo_units must be currency or milliunits, not {self.memo_units!r}"
            )


DEFAULT_RULES = Rules()
