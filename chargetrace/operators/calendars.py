"""Daily charge and shipment counts per owner and amount.

A calendar has one row per owner, amount and day, so window partition size is bounded by the number of days, regardless
of how many charges and shipments share the amount.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chargetrace.keys import AMOUNT_KEY, CHARGE_DAY_KEY
from chargetrace.operators.skew import skew_join


def day_window() -> WindowSpec:
    """Return a window partitioned by owner and amount and ordered by date. Range frames are measured in days."""
    return Window.partitionBy(*AMOUNT_KEY).orderBy(F.unix_date("day"))


def build_amount_calendar(
    charges: DataFrame, candidates: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Count ``charges`` and ``shipments`` and compute any ``extra_aggs`` per owner, amount and ``day``."""
    charge_events = charges.select(
        *AMOUNT_KEY, F.col("txn_date").alias("day"), "txn_id"
    )
    shipment_events = candidates.select(
        *AMOUNT_KEY, F.col("order_date").alias("day"), "shipment_id", "order_id"
    )
    events = charge_events.unionByName(
        shipment_events.dropna(subset=["amount", "day"]), allowMissingColumns=True
    )
    counts = [
        F.count("txn_id").alias("charges"),
        F.count("shipment_id").alias("shipments"),
    ]
    return events.groupBy(*AMOUNT_KEY, "day").agg(*counts, *extra_aggs)


def with_shipment_range(calendar: DataFrame, band_days: int) -> DataFrame:
    """Add the range ``(passed, reached]`` of date-ordered shipment positions within each day's date band."""
    frame_ends = {"passed": -band_days - 1, "reached": band_days}
    return calendar.withColumns(
        {
            name: F.zeroifnull(
                F.sum("shipments").over(
                    day_window().rangeBetween(Window.unboundedPreceding, end)
                )
            )
            for name, end in frame_ends.items()
        }
    )


def with_run_number(calendar: DataFrame, continues_run: Column) -> DataFrame:
    """Add ``run_no``, which increments on each row where ``continues_run`` is false or null (gaps and islands)."""
    flagged = calendar.withColumn("run_no", F.when(continues_run, 0).otherwise(1))
    return flagged.withColumn("run_no", F.sum("run_no").over(day_window()))


def join_calendar(
    charges: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each charge to the calendar row for its owner, amount and transaction date."""
    return skew_join(
        charges, calendar.withColumnRenamed("day", "txn_date"), CHARGE_DAY_KEY, how
    )
