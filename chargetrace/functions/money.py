"""Exact conversions between report strings, decimal currency and ledger milliunits ($12.50 spent is -12500)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_TYPE = "decimal(18,3)"
_UNKNOWN_AMOUNT = "nan"
_AMOUNT_PATTERN = r"^-?[0-9]{1,9}(?:\.[0-9]{1,3})?\z"


def read_currency(text: Column | str) -> Column:
    """Parse a currency string such as ``$1,234.50`` into a decimal, returning null if it is invalid."""
    cleaned = F.trim(F.replace(F.replace(text, F.lit("$")), F.lit(",")))
    return F.when(cleaned.rlike(_AMOUNT_PATTERN), cleaned.cast(CURRENCY_TYPE))


def read_milliunits(text: Column | str) -> Column:
    """Parse a currency string into ledger milliunits, returning null if it is invalid."""
    return to_milliunits(read_currency(text))


def to_milliunits(currency: Column) -> Column:
    """Convert a currency amount to ledger milliunits, where spending is negative."""
    return (currency * -1000).cast("bigint")


def to_currency(milliunits: Column) -> Column:
    """Convert ledger milliunits to a currency amount, where spending is positive."""
    return (milliunits * F.expr("-0.001BD")).cast(CURRENCY_TYPE)


def currency_text(milliunits: Column) -> Column:
    """Format milliunits as currency for a memo: ``12.05``, ``12.5``, ``3.0``, or ``nan`` for null."""
    return F.coalesce(
        F.regexp_replace(to_currency(milliunits).cast("string"), "00?$", ""),
        F.lit(_UNKNOWN_AMOUNT),
    )


def milliunit_text(milliunits: Column) -> Column:
    """Format milliunits as a string, using ``nan`` for null."""
    return F.coalesce(milliunits.cast("string"), F.lit(_UNKNOWN_AMOUNT))


def total(values: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``, returning 0 if there are none."""
    values = F.col(values) if isinstance(values, str) else values
    return F.coalesce(
        F.sum(values if where is None else F.when(where, values)), F.lit(0)
    )
