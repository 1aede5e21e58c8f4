"""Column name normalization and file name patterns for downloads."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords used to infer a column's type from its name. Money takes precedence over date.
MONEY_KEYWORDS = ("total", "charge", "amount")
DATE_KEYWORDS = ("date",)

# The pattern that each non-snake style replaces with an underscore after lowercasing.
_SEPARATORS = {"space": " ", "runs": "[^a-z0-9_]+", "chars": "[^a-z0-9_]"}
# Substitutions for the snake style, applied in order. These patterns behave the same in Java and Python.
_SNAKE_REWRITES = (
    ("(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z0-9]+", "_"),
    ("^_|_$", ""),
    ("^$", "x"),
)
NAMING_STYLES = (*_SEPARATORS, "snake")

# Downloads are named after their date range, e.g. 01-Jul-2021_to_31-Jul-2021.csv.
_DATE_PATTERN = "([0-9]{2}-[A-Za-z0-9_]{3}-[0-9]{4})"
DATE_RANGE_PATTERN = f"^{_DATE_PATTERN}_to_{_DATE_PATTERN}"
FILE_NAME_PATTERNS = {
    "any_csv": r"\.csv\z",
    "range_prefix": rf"(?s){DATE_RANGE_PATTERN}.*\.csv\z",
    "range_exact": rf"{DATE_RANGE_PATTERN}\.csv\z",
}


def normalize_header(header: Column, style: str) -> Column:
    """Normalize a column of header cells into column names, using one of ``NAMING_STYLES``."""
    if style != "snake":
        return F.regexp_replace(F.lower(header), _SEPARATORS[style], "_")
    for pattern, replacement in _SNAKE_REWRITES:
        header = F.regexp_replace(header, pattern, replacement)
    return F.lower(header)


def suffix_duplicate_names(names: Column) -> Column:
    """Suffix duplicate names in an array with ``_2``, ``_3`` and so on, leaving the first occurrence unchanged."""

    def add_suffix(name: Column, index: Column) -> Column:
        occurrence = index + 1 - F.size(F.array_remove(F.slice(names, 1, index), name))
        return F.concat_ws("_", name, F.when(occurrence > 1, occurrence.cast("string")))

    return F.transform(names, add_suffix)


def normalize_column_name(name: str, style: str) -> str:
    """Normalize a DataFrame column name, using one of ``NAMING_STYLES``."""
    if style != "snake":
        return re.sub(_SEPARATORS[style], "_", name.lower())
    for pattern, replacement in _SNAKE_REWRITES:
        name = re.sub(pattern, replacement, name)
    return name.lower()


def column_kind(name: Column) -> Column:
    """Infer a column's type from its name: ``money``, ``date`` or ``text``."""
    return (
        F.when(name.rlike("|".join(MONEY_KEYWORDS)), "money")
        .when(name.rlike("|".join(DATE_KEYWORDS)), "date")
        .otherwise("text")
    )
