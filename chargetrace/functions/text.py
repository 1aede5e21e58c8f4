"""String normalization and formatting for memos and listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape backslashes first to avoid double-escaping the ones added by later replacements.
_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return F.trim(null_to_empty(text)) == ""


def normalize_name(name: Column | str) -> Column:
    """Keep only a name's ASCII letters and lowercase them, so that formatting variants compare equal."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z]+", ""))


def truncate_title(title: Column | str, width: int) -> Column:
    """Truncate a title to ``width`` characters for a memo, always appending ``...``."""
    return F.concat(F.substring(null_to_empty(title), 1, width), F.lit("..."))


def quoted(text: Column) -> Column:
    """Escape a string onto one line and single-quote it, using double quotes instead if that avoids an escape."""
    escaped = text
    for character, escape in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    single_quote = F.lit("'")
    double_quote = F.lit('"')
    return F.when(
        text.contains("'") & ~text.contains('"'),
        F.concat(double_quote, escaped, double_quote),
    ).otherwise(
        F.concat(
            single_quote, F.replace(escaped, single_quote, F.lit("\\'")), single_quote
        )
    )


def format_id_list(ids: Column) -> Column:
    """Format an array of numeric IDs as a comma-separated string."""
    return F.array_join(ids.cast("array<string>"), ",")
