"""Assign charges to shipments that match on amount and fall within a date band.

Candidate links are never enumerated: n charges and m shipments with the same amount and week would produce n * m rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargetrace.functions.dates import lag_days
from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.money import total
from chargetrace.keys import (
    AMOUNT_KEY,
    CHARGE_KEY,
    CHARGE_DAY_KEY,
    DATED_CHARGE_KEY,
    ORDER_DAY_KEY,
    SHIPMENT_KEY,
    TRANSACTION_KEY,
)
from chargetrace.operators import kernels
from chargetrace.operators.calendars import (
    build_amount_calendar,
    day_window,
    join_calendar,
    with_run_number,
    with_shipment_range,
)
from chargetrace.operators.matching import band_join, count_band_matches, count_by_day
from chargetrace.operators.skew import OrderedGroups, find_hot_keys, skew_join
from chargetrace.session import materialize


def match_components(
    charges: DataFrame, candidates: DataFrame, band_days: int
) -> DataFrame:
    """Label each linked charge with its connected component (``case_id``) in the charge-shipment graph.

    All bands have the same width, so a component is a run of charge days that each share a shipment with the previous one.
    """
    calendar = build_amount_calendar(
        charges, candidates, F.min("shipment_id").alias("lowest_id")
    )
    calendar = calendar.withColumn(
        "lowest_id",
        F.min("lowest_id").over(day_window().rangeBetween(-band_days, band_days)),
    )
    linked = with_shipment_range(calendar, band_days).where(
        "charges > 0 AND reached > passed"
    )
    component_window = Window.partitionBy(*AMOUNT_KEY, "run_no")
    days = with_run_number(
        linked, F.lag("reached").over(day_window()) > F.col("passed")
    ).select(
        *AMOUNT_KEY,
        "day",
        F.min("lowest_id").over(component_window).alias("case_id"),
        F.sum("charges").over(component_window).alias("charge_count"),
        (
            F.max("reached").over(component_window)
            - F.min("passed").over(component_window)
        ).alias("shipment_count"),
        F.min("day").over(component_window).alias("first_date"),
        F.max("day").over(component_window).alias("last_date"),
    )
    return join_calendar(charges.select(*DATED_CHARGE_KEY), days).drop("txn_date")


def maximum_matching(
    charges: DataFrame, candidates: DataFrame, band_days: int
) -> DataFrame:
    """Compute the size of the maximum bipartite matching of charges to shipments for each owner and amount.

    Greedily assigning each charge, in date order, the oldest unassigned shipment in its band is optimal (Glover, 1967).
    """

    def accumulate_pairs(acc: Column, day: Column) -> Column:
        start, end = _assigned_shipment_range(acc["used"], day)
        return F.struct(end.alias("used"), (acc["pairs"] + end - start).alias("pairs"))

    max_pairs = F.aggregate(
        "days", F.expr("struct(0L AS used, 0L AS pairs)"), accumulate_pairs
    )["pairs"]
    groups = _aggregate_linked_groups(charges, candidates, band_days).withColumn(
        "max_pairs", max_pairs
    )
    return groups.withColumn(
        "surplus_charges", F.col("charge_count") - F.col("max_pairs")
    ).drop("days")


def find_max_matching_pairs(
    charges: DataFrame, candidates: DataFrame, band_days: int
) -> DataFrame:
    """Return the pairs of one maximum matching, whose size is given by ``maximum_matching``."""

    def append_end_offset(end_offsets: Column, day: Column) -> Column:
        return F.array_append(
            end_offsets, _assigned_shipment_range(F.element_at(end_offsets, -1), day)[1]
        )

    groups = _aggregate_linked_groups(charges, candidates, band_days)
    prior_offsets = F.slice(
        F.aggregate("days", F.expr("array(0L)"), append_end_offset), 1, F.size("days")
    )
    days = groups.select(
        *AMOUNT_KEY,
        F.inline(
            F.arrays_zip(F.col("days").alias("turn"), prior_offsets.alias("used"))
        ),
    )
    start, end = _assigned_shipment_range(F.col("used"), F.col("turn"))
    days = days.select(*AMOUNT_KEY, "turn.day", start.alias("start"), end.alias("end"))

    ranked_charges = (
        OrderedGroups.of(charges.select(*DATED_CHARGE_KEY), CHARGE_DAY_KEY, ["txn_id"])
        .number("place")
        .rows
    )
    assigned = (
        join_calendar(ranked_charges, days)
        .withColumn("place", F.col("start") + F.col("place"))
        .where("place <= `end`")
    )
    ranked_shipments = (
        OrderedGroups.of(
            _select_dated_candidates(candidates),
            AMOUNT_KEY,
            ["order_date", "shipment_id"],
        )
        .number("place")
        .rows
    )
    pairs = assigned.join(ranked_shipments, [*AMOUNT_KEY, "place"])
    return pairs.select(
        *CHARGE_KEY, "shipment_id", "order_id", lag_days().alias("lag_days")
    )


def assign_one_to_one(
    charges: DataFrame, candidates: DataFrame, band_days: int
) -> DataFrame:
    """Pair charges and shipments one to one: closest dates first, then by charge date, charge id and shipment id.

    Each owner and amount group is processed in a single task if it fits. Hot keys are processed in distributed
    rounds, which produce the same result.
    """
    charges, shipments = charges.select(*DATED_CHARGE_KEY), _select_dated_candidates(
        candidates
    )
    hot_keys = find_hot_keys(
        charges.select(*AMOUNT_KEY).unionByName(shipments.select(*AMOUNT_KEY)),
        AMOUNT_KEY,
    )
    if hot_keys.isEmpty():
        assigned = _assign_in_task(charges, shipments, band_days)
    else:
        hot_keys = materialize(hot_keys)
        regular_inputs = [
            skew_join(df, hot_keys, AMOUNT_KEY, "left_anti")
            for df in (charges, shipments)
        ]
        skewed_inputs = [
            materialize(skew_join(df, hot_keys, AMOUNT_KEY, "left_semi"))
            for df in (charges, shipments)
        ]
        assigned = _assign_in_task(*regular_inputs, band_days).unionByName(
            _assign_in_rounds(*skewed_inputs, band_days)
        )
    return assigned.select(
        *CHARGE_KEY,
        "link_count",
        "shipment_id",
        "order_id",
        lag_days().alias("lag_days"),
    )


def _select_dated_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.select(*ORDER_DAY_KEY, "shipment_id", "order_id").dropna(
        subset=ORDER_DAY_KEY
    )


def _aggregate_linked_groups(
    charges: DataFrame, candidates: DataFrame, band_days: int
) -> DataFrame:
    """Count linked charges, shipments and links, and collect sorted charge ``days``, per owner and amount with a link."""
    near_charges = F.sum("charges").over(
        day_window().rangeBetween(-band_days, band_days)
    )
    calendar = with_shipment_range(
        build_amount_calendar(charges, candidates), band_days
    ).withColumn("near_charges", near_charges)
    link_count = F.col("charges") * (F.col("reached") - F.col("passed"))
    groups = calendar.groupBy(*AMOUNT_KEY).agg(
        total("charges", link_count > 0).alias("charge_count"),
        total("shipments", F.col("near_charges") > 0).alias("shipment_count"),
        F.sum(link_count).alias("link_count"),
        F.sort_array(
            F.collect_list(
                F.when(link_count > 0, F.struct("day", "charges", "passed", "reached"))
            )
        ).alias("days"),
    )
    return groups.where(F.col("link_count") > 0)


def _assigned_shipment_range(
    prior_offset: Column, day: Column
) -> tuple[Column, Column]:
    """Return the range ``(start, end]`` of date-ordered shipment positions assigned to a day's charges."""
    start = F.greatest(prior_offset, day["passed"])
    return start, F.least(start + day["charges"], day["reached"])


def _assign_in_task(
    charges: DataFrame, shipments: DataFrame, band_days: int
) -> DataFrame:
    """Assign each group in one task, using Python only if charges can compete for a shipment, else the closest match."""
    charge_groups = charges.groupBy(*AMOUNT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("txn_date", "txn_id"))).alias("queue")
    )
    sorted_shipments = F.sort_array(
        F.collect_list(F.struct("shipment_id", "order_id", "order_date"))
    )
    groups = charge_groups.join(
        shipments.groupBy(*AMOUNT_KEY).agg(sorted_shipments.alias("stock")),
        AMOUNT_KEY,
        "left",
    )
    gaps = F.transform(
        "queue",
        lambda charge, i: F.datediff(
            charge["txn_date"], F.get("queue", i - 1)["txn_date"]
        ),
    )
    is_contested = F.coalesce(
        (F.array_size("stock") > 0) & (F.array_min(gaps) <= 2 * band_days), F.lit(False)
    )
    groups = groups.withColumn("contested", evaluate_once(is_contested))
    uncontested = groups.where("NOT contested")
    contested = groups.where("contested")
    return _assign_closest(uncontested, band_days).union(
        _assign_greedily(contested, band_days)
    )


def _assign_closest(groups: DataFrame, band_days: int) -> DataFrame:
    def with_distance(shipment: Column) -> Column:
        return F.struct(
            F.abs(F.datediff("txn_date", shipment["order_date"])).alias("days"),
            shipment.alias("shipment"),
        )

    links = F.filter(
        F.transform("stock", with_distance), lambda link: link["days"] <= band_days
    )
    linked = groups.select(*AMOUNT_KEY, "stock", F.inline("queue")).withColumn(
        "links", links
    )
    link_count = F.zeroifnull(F.array_size("links")).cast("bigint").alias("link_count")
    return linked.withColumn("best", F.array_min("links")).select(
        *DATED_CHARGE_KEY, link_count, "best.shipment.*"
    )


def _assign_greedily(groups: DataFrame, band_days: int) -> DataFrame:
    paired = kernels.apply_kernel(
        kernels.pair_closest_first,
        "struct<chosen: array<int>, links: array<bigint>>",
        F.transform("queue.txn_date", lambda day: F.unix_date(day)),
        F.coalesce(
            F.transform("stock.order_date", lambda day: F.unix_date(day)), F.array()
        ),
        F.lit(band_days),
    )
    exploded = groups.withColumn("paired", paired).select(
        "*", F.posexplode("queue").alias("place", "charge")
    )
    return exploded.select(
        *AMOUNT_KEY,
        "charge.*",
        F.get("paired.links", "place").alias("link_count"),
        F.get("stock", F.get("paired.chosen", "place")).alias("shipment"),
    ).select(*DATED_CHARGE_KEY, "link_count", "shipment.*")


def _assign_in_rounds(
    charges: DataFrame, shipments: DataFrame, band_days: int
) -> DataFrame:
    """Assign iteratively: each round pairs the n-th charge of every uncontested day with its n-th candidate shipment."""
    match_counts = count_band_matches(charges, shipments, band_days, band_days)
    round_results = [charges.join(shipments, AMOUNT_KEY).limit(0)]
    while not (
        day_pairs := materialize(
            _find_uncontested_candidates(charges, shipments, band_days)
        )
    ).isEmpty():
        eligible_charges = skew_join(
            charges, day_pairs.select(*CHARGE_DAY_KEY), CHARGE_DAY_KEY, "left_semi"
        )
        eligible_charges = (
            OrderedGroups.of(eligible_charges, CHARGE_DAY_KEY, ["txn_id"])
            .number("place")
            .rows
        )
        candidates = OrderedGroups.of(
            skew_join(shipments, day_pairs, ORDER_DAY_KEY),
            CHARGE_DAY_KEY,
            ["shipment_id"],
        )
        pairs = materialize(
            eligible_charges.join(
                candidates.number("place").rows, [*CHARGE_DAY_KEY, "place"]
            ).drop("place")
        )
        charges = materialize(charges.join(pairs, TRANSACTION_KEY, "left_anti"))
        shipments = materialize(shipments.join(pairs, SHIPMENT_KEY, "left_anti"))
        round_results.append(pairs)
    pairs = reduce(DataFrame.unionByName, round_results)
    return match_counts.select(
        *DATED_CHARGE_KEY, F.col("match_count").alias("link_count")
    ).join(pairs, DATED_CHARGE_KEY, "left")


def _find_uncontested_candidates(
    charges: DataFrame, shipments: DataFrame, band_days: int
) -> DataFrame:
    """Return each charge day's one or two closest order days, unless another charge day has priority for either."""
    links = band_join(
        charges.select(*CHARGE_DAY_KEY).distinct(),
        count_by_day(shipments),
        band_days,
        band_days,
    )
    distance = F.abs(lag_days())
    priority = F.struct(distance.alias("distance"), "txn_date")
    charge_day_window = Window.partitionBy(*CHARGE_DAY_KEY)
    return (
        links.withColumn(
            "first_claim",
            priority == F.min(priority).over(Window.partitionBy(*ORDER_DAY_KEY)),
        )
        .withColumn("closest", distance == F.min(distance).over(charge_day_window))
        .where("closest")
        .withColumn("uncontested", F.bool_and("first_claim").over(charge_day_window))
        .where("uncontested")
        .select(*CHARGE_DAY_KEY, "order_date")
    )
