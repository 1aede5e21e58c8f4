"""Binning that turns a range join into an equi-join, giving Spark a key to shuffle on."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bin width as a multiple of the range width. Wider bins replicate fewer rows but need more comparisons.
_RANGES_PER_BIN = 3


@dataclass(frozen=True)
class RangeBins:
    """Integer bins for joining on the range ``[centre - below, centre + above]``.

    Each range overlaps one or two bins, and every value in the range falls into one of them.
    """

    below: int
    above: int

    def of(self, value: Column) -> Column:
        """Return the index of the bin containing ``value``."""
        return F.floor(value / (_RANGES_PER_BIN * (self.below + self.above + 1)))

    def reached_by(self, centre: Column) -> Column:
        """Explode into one row per bin that overlaps the range around ``centre``."""
        return F.explode(
            F.sequence(self.of(centre - self.below), self.of(centre + self.above))
        )
