"""Parse CSV text stored in a column into records and cells.

Spark's CSV reader applies one header to all files and does not number records, but column order varies between
downloads and memos must follow file order. All quantifiers are possessive, so matching takes linear time and
constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_BYTE_ORDER_MARK = r"\x{FEFF}"
_RECORD_PATTERN = (
    rf"(?:\A{_BYTE_ORDER_MARK})?+(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def extract_first_record(text: Column | str) -> Column:
    """Return the first record's text, or an empty string if there are no records."""
    return F.regexp_extract(text, _RECORD_PATTERN, 1)


def extract_records(text: Column | str) -> Column:
    """Return the text of every record, including the header. Empty lines and a byte order mark are skipped."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1), "")


def raw_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), quoted_cells).otherwise(F.split(record, ","))


def cell_value(raw_cell: Column) -> Column:
    """Unquote and unescape a cell, returning null if the raw cell is empty."""
    unquoted = F.replace(
        F.regexp_substr(raw_cell, F.lit(rf'(?<=\A"){_QUOTED_CONTENT_PATTERN}')),
        F.lit('""'),
        F.lit('"'),
    )
    return F.when(raw_cell.startswith('"'), unquoted).when(raw_cell != "", raw_cell)


def has_open_quote(raw_cell: Column) -> Column:
    """Check whether a cell has an unterminated quote, which indicates a truncated file."""
    return raw_cell.rlike(rf'\A"{_QUOTED_CONTENT_PATTERN}\z')
