"""Helpers that prevent Spark from evaluating an expression repeatedly."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column | str) -> Column:
    """Wrap an expensive expression in a generator so it is evaluated once per row. Use with ``withColumn``.

    Predicate pushdown inlines a projected expression into the filter, so a parsed cell that is tested three times is
    parsed four times. Filters on a generator's output are not pushed below it; all other filters still are.
    """
    return F.explode(F.array(value))
