"""Date expressions, including parsers for the formats used in reports and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"^(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?:19|20)?[0-9]{2}\z"
_TWO_DIGIT_YEAR_PIVOT = "69"
_MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


def read_date(text: Column | str) -> Column:
    """Parse a ``YYYY-MM-DD`` or month/day/year date, returning null if it is invalid or outside 1900-2099."""
    text = F.trim(text)
    year = F.substring_index(text, "/", -1)
    century = F.when(year >= _TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    reordered = F.concat(F.lpad(year, 4, century), F.lit("-"), month_day)
    return (
        F.when(text.rlike(_US_DATE_PATTERN), reordered)
        .when(text.rlike(_ISO_DATE_PATTERN), text)
        .try_cast("date")
    )


def read_stamp(text: Column) -> Column:
    """Parse a file-name date such as ``01-Jul-2021``, returning null if it is invalid or outside 1900-2099."""
    month = F.array_position(F.lit(_MONTH_NAMES), F.substring(text, 4, 3))
    iso = F.concat_ws(
        "-", F.substring(text, 8, 4), month.cast("string"), F.substring(text, 1, 2)
    )
    return F.when(
        text.rlike(rf"^[0-9]{{2}}-(?:{'|'.join(_MONTH_NAMES)})-(?:19|20)[0-9]{{2}}\z"),
        iso,
    ).try_cast("date")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(date_col, "month").alias("month_start")


def lag_days() -> Column:
    """Return the days from ``order_date`` to ``txn_date``, negative if the charge precedes the order."""
    return F.datediff("txn_date", "order_date")
