"""Where and why matching by amount goes wrong."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetrace.functions.dates import lag_days
from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.money import total
from chargetrace.functions.transactions import on_shop_account
from chargetrace.keys import (
    AMOUNT_KEY,
    CHARGE_DAY_KEY,
    DATED_CHARGE_KEY,
    ORDER_KEY,
    OWNER_KEY,
)
from chargetrace.operators.calendars import (
    build_amount_calendar,
    day_window,
    with_run_number,
    with_shipment_range,
)
from chargetrace.operators.matching import (
    band_join,
    count_band_matches,
    shipment_candidates,
    count_by_day,
)
from chargetrace.operators.orders import order_totals
from chargetrace.operators.skew import skew_join
from chargetrace.operators.updates import UNMATCHED_FLAG

# Age bands of pending charges, each with its greatest age in days.
AGE_BANDS = {"week": 7, "month": 30, "quarter": 90}
# A subscription recurs after this many days, on enough dates and in a large enough share of its gaps.
MONTHLY_GAP_DAYS = (27, 33)
MIN_RECURRING_DATES = 3
MIN_MONTHLY_SHARE = 0.75
# Equal charges at most this many days apart belong to one burst.
MAX_BURST_GAP_DAYS = 1


def ambiguous_amounts(charges: DataFrame, candidates: DataFrame) -> DataFrame:
    """The amounts at which matching pairs several charges or several shipments, with the number of pairs."""
    booked = charges.groupBy(*AMOUNT_KEY).agg(F.count("*").alias("charge_count"))
    shipped = candidates.groupBy(*AMOUNT_KEY).agg(
        F.count("*").alias("shipment_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    pairs = booked.join(shipped, AMOUNT_KEY).withColumn(
        "pair_count", F.col("charge_count") * F.col("shipment_count")
    )
    return pairs.where(F.col("pair_count") > 1).select(
        *AMOUNT_KEY,
        "charge_count",
        "shipment_count",
        "pair_count",
        "order_count",
        "first_order_date",
        "last_order_date"
    )


def uncharged_shipments(
    shipments: DataFrame, ledger: DataFrame, account_pattern: str, band_days: int
) -> DataFrame:
    """The shipments that no nearby shop transaction pays for, each with its ``likely_cause``."""
    due = shipment_candidates(shipments).where(
        F.col("order_date").isNotNull() & (F.col("amount") != 0)
    )
    whole = order_totals(shipments).where(F.col("shipment_count") > 1)
    due = skew_join(
        due,
        whole.select(*ORDER_KEY, F.col("total_charged").alias("whole")),
        ORDER_KEY,
        "left",
    )
    # Each shipment looks for its own total and for that of its whole order in one pass.
    due = due.withColumnRenamed("amount", "total_charged")
    sought = due.withColumn(
        "amount", F.explode(F.array("total_charged", "whole"))
    ).dropna(subset="amount")
    on_shop = on_shop_account(account_pattern)
    booked = ledger.groupBy(*CHARGE_DAY_KEY).agg(F.bool_or(on_shop).alias("on_shop"))
    near = band_join(
        sought, booked, band_days, band_days, "left", days=("order_date", "txn_date")
    )
    own = F.col("amount") == F.col("total_charged")
    shipment = ["owner_id", "shipment_id", "order_id", "order_date", "total_charged"]
    found = near.groupBy(*shipment).agg(
        F.count_if(own & F.col("on_shop")).alias("charged"),
        F.bool_or(own & ~F.col("on_shop")).alias("other_account"),
        F.bool_or(~own & F.col("on_shop")).alias("whole_order"),
    )
    ever = ledger.where(on_shop).select(
        *OWNER_KEY,
        F.col("amount").alias("total_charged"),
        F.lit(True).alias("other_date")
    )
    uncharged = skew_join(
        found.where(F.col("charged") == 0),
        ever.distinct(),
        [*OWNER_KEY, "total_charged"],
        "left",
    )
    causes = [
        F.when(F.col(cause), cause)
        for cause in ("other_account", "whole_order", "other_date")
    ]
    return uncharged.select(
        *shipment, F.coalesce(*causes, F.lit("not_charged")).alias("likely_cause")
    )


def find_charge_bursts(
    outflows: DataFrame, candidates: DataFrame, band_days: int
) -> DataFrame:
    """Runs of equal charges on adjoining days, with the number of them that no shipment justifies."""
    calendar = with_shipment_range(
        build_amount_calendar(
            outflows, candidates, F.min("txn_id").alias("first_txn_id")
        ),
        band_days,
    )
    adjoins = F.datediff("day", F.lag("day").over(day_window())) <= MAX_BURST_GAP_DAYS
    bursts = (
        with_run_number(calendar.where(F.col("charges") > 0), adjoins)
        .groupBy(*AMOUNT_KEY, "run_no")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("charges").alias("charge_count"),
            F.min("first_txn_id").alias("first_txn_id"),
            (F.max("reached") - F.min("passed")).alias("shipment_count"),
        )
    )
    excess = F.greatest(F.col("charge_count") - F.col("shipment_count"), F.lit(0))
    return (
        bursts.where(F.col("charge_count") > 1)
        .withColumn("excess_count", excess)
        .drop("run_no")
    )


def recurring_charges(outflows: DataFrame, shipments: DataFrame) -> DataFrame:
    """Series of equal charges by one payee that recur monthly, and whether any shipment has their amount."""
    series = [*OWNER_KEY, "payee_name", "amount"]
    dates = (
        outflows.where(F.col("payee_name").isNotNull())
        .select(*series, "txn_date")
        .distinct()
    )
    gap = F.datediff(
        "txn_date",
        F.lag("txn_date").over(Window.partitionBy(*series).orderBy("txn_date")),
    )
    summary = (
        dates.withColumn("gap", gap)
        .groupBy(*series)
        .agg(
            F.count("*").alias("date_count"),
            F.count_if(F.col("gap").between(*MONTHLY_GAP_DAYS)).alias("monthly_gaps"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
        .where(F.col("date_count") >= MIN_RECURRING_DATES)
        .where(F.col("monthly_gaps") >= MIN_MONTHLY_SHARE * (F.col("date_count") - 1))
    )
    shipped = shipments.select(
        *OWNER_KEY,
        evaluate_once("total_charged").alias("amount"),
        F.lit(True).alias("has_order")
    )
    return skew_join(summary, shipped.distinct(), AMOUNT_KEY, "left").fillna(
        False, ["has_order"]
    )


def sweep_band_widths(
    charges: DataFrame, candidates: DataFrame, widest: int = 30
) -> DataFrame:
    """For each band from 0 to ``widest`` days, how many charges would have no match, one and several.

    One join at the widest band finds at which distance each charge gains its first and its second match.
    """
    near = band_join(
        charges.groupBy(*CHARGE_DAY_KEY).count(),
        count_by_day(candidates),
        widest,
        widest,
        "left",
    )
    outwards = Window.partitionBy(*CHARGE_DAY_KEY).orderBy("distance", "order_date")
    steps = near.withColumns(
        {
            "distance": F.zeroifnull(F.abs(lag_days())),
            "gained": F.zeroifnull("day_count"),
        }
    )
    steps = steps.withColumns(
        {
            "after": F.sum("gained").over(outwards),
            "step_no": F.row_number().over(outwards),
        }
    )
    before = F.col("after") - F.col("gained")
    after = F.col("after")
    changes = steps.groupBy("distance").agg(
        total("count", F.col("step_no") == 1).alias("charges"),
        total("count", (before < 1) & (after >= 1)).alias("first_matches"),
        total("count", (before < 2) & (after >= 2)).alias("second_matches"),
        F.sum(F.col("gained") * F.col("count")).alias("pairs"),
    )
    inside = F.col("distance") <= F.col("band_days")
    matched = total("first_matches", inside)
    ambiguous = total("second_matches", inside)
    bands = charges.sparkSession.range(0, widest + 1, 1, 1).select(
        F.col("id").cast("int").alias("band_days")
    )
    return (
        changes.withColumn("band_days", F.explode(F.sequence(F.lit(0), F.lit(widest))))
        .unionByName(bands, allowMissingColumns=True)
        .groupBy("band_days")
        .agg(
            (total("charges") - matched).alias("unmatched_count"),
            (matched - ambiguous).alias("single_count"),
            ambiguous.alias("ambiguous_count"),
            total("pairs", inside).alias("pair_count"),
        )
    )


def pending_aging(
    charges: DataFrame, candidates: DataFrame, as_of: date, band_days: int
) -> DataFrame:
    """Each owner's pending charges by age, with how many of them a date-band match would clear."""
    flagged = charges.select(
        *DATED_CHARGE_KEY, (F.col("flag_color") == UNMATCHED_FLAG).alias("is_red")
    )
    age = F.datediff(F.lit(as_of), "txn_date")
    age_band = F.coalesce(
        *(F.when(age <= days, name) for name, days in AGE_BANDS.items()), F.lit("older")
    )
    return (
        count_band_matches(flagged, candidates, band_days, band_days)
        .groupBy(*OWNER_KEY, age_band.alias("age_band"))
        .agg(
            F.count("*").alias("charge_count"),
            F.sum("amount").alias("amount"),
            F.min("txn_date").alias("oldest_date"),
            F.count_if(F.col("match_count") == 1).alias("clearable_count"),
            F.count_if("is_red").alias("red_count"),
        )
    )
