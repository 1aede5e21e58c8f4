"""Normalize the column names and data types of raw reports."""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.functions import money
from chargetrace.functions.dates import read_date
from chargetrace.functions.names import (
    DATE_KEYWORDS,
    MONEY_KEYWORDS,
    NAMING_STYLES,
    normalize_column_name,
)


def normalize_columns(df: DataFrame, style: str = "space") -> DataFrame:
    """Rename all columns using one of ``NAMING_STYLES``. The snake style also adds numeric suffixes to duplicates."""
    if style not in NAMING_STYLES:
        raise ValueError(
            f"style must be one of {', '.join(NAMING_STYLES)}, not {style!r}"
        )
    name_counts: Counter[str] = Counter()
    names = []
    for name in (normalize_column_name(column, style) for column in df.columns):
        name_counts[name] += 1
        names.append(
            f"{name}_{name_counts[name]}"
            if style == "snake" and name_counts[name] > 1
            else name
        )
    return df.toDF(*names)


def find_text_columns(df: DataFrame, keywords: Sequence[str]) -> list[str]:
    """Return the string columns whose name contains any of the keywords."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and any(keyword in name for keyword in keywords)
    ]


def money_to_milliunits(
    df: DataFrame,
    keywords: Sequence[str] = MONEY_KEYWORDS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Parse money strings as ledger milliunits in ``columns``, defaulting to the columns that match ``keywords``."""
    return _convert_columns(df, money.read_milliunits, keywords, columns)


def money_to_decimal(
    df: DataFrame,
    keywords: Sequence[str] = ("total",),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Parse money strings as decimal currency in ``columns``, defaulting to the columns that match ``keywords``."""
    return _convert_columns(df, money.read_currency, keywords, columns)


def parse_dates(
    df: DataFrame,
    keywords: Sequence[str] = DATE_KEYWORDS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Parse date strings in ``columns``, defaulting to the columns that match ``keywords``."""
    return _convert_columns(df, read_date, keywords, columns)


def type_report(report: DataFrame) -> DataFrame:
    """Parse a report's money and date columns, detected by name. Malformed values become null and never fail the job."""
    return parse_dates(money_to_milliunits(report))


def convert_amounts(df: DataFrame, to: str, column: str = "amount") -> DataFrame:
    """Convert a column to ``currency`` spent, or back to ``milliunits``."""
    if to == "currency":
        return df.withColumn(column, money.to_currency(F.col(column)))
    if to == "milliunits":
        return df.withColumn(
            column, money.to_milliunits(F.col(column).cast(money.CURRENCY_TYPE))
        )
    raise ValueError(f"to must be 'currency' or 'milliunits', not {to!r}")


def _convert_columns(
    df: DataFrame,
    read: Callable[[str], Column],
    keywords: Sequence[str],
    columns: Sequence[str] | None,
) -> DataFrame:
    names = find_text_columns(df, keywords) if columns is None else columns
    return df.withColumns({name: _cached_parse_column(read, name) for name in names})


@cache
def _cached_parse_column(read: Callable[[str], Column], name: str) -> Column:
    """Cache the parse expression: building it takes many JVM calls, which a stream would repeat every micro-batch."""
    return read(f"`{name.replace('`', '``')}`")
