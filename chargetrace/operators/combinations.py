"""Match charges to combinations of recently ordered lines using subset-sum search."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargetrace.errors import InputError
from chargetrace.functions.text import format_id_list
from chargetrace.keys import (
    AMOUNT_KEY,
    CHARGE_KEY,
    DATED_CHARGE_KEY,
    FILE_KEY,
    LINE_KEY,
    OWNER_KEY,
    TRANSACTION_KEY,
)
from chargetrace.operators import filters, kernels
from chargetrace.operators.downloads import get_latest_ledger
from chargetrace.operators.normalize import type_report
from chargetrace.operators.pools import (
    build_pools,
    build_lookback_pools,
    member_ids,
    member_lines,
    recent_items,
    find_subset_sums,
)
from chargetrace.operators.skew import skew_join, repartition_for_compute, top_per_group
from chargetrace.rules import Rules
from chargetrace.session import materialize
from chargetrace.sources.reports import ITEMS, get_latest_reports, parse_report_rows

MEMBER_FIELDS = ("line_id", "order_date", "title", "item_total")
# Counting subsets of any size enumerates 2^(n/2) sums for a pool of n lines.
MAX_UNRESTRICTED_POOL = 44
# Bucket width in milliunits. Amounts in a bucket reuse those sums, so this also caps the lookups per task.
_AMOUNT_RANGE = 1 << 17


def recent_charges(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Return the card's recent unapproved charges, which are the input to the combination search."""
    charges = filters.non_transfer_charges(ledger, rules.card_account)
    return filters.filter_trailing_days(
        charges, "txn_date", rules.as_of, rules.recent_days
    ).select(*DATED_CHARGE_KEY)


def with_pools(
    charges: DataFrame,
    pools: DataFrame,
    join_keys: Sequence[str] = OWNER_KEY,
    how: str = "inner",
) -> DataFrame:
    """Join each charge to its pool and repartition, so that a high-volume owner's search runs on all executors."""
    return repartition_for_compute(
        skew_join(charges, pools, join_keys, how), *TRANSACTION_KEY
    )


def find_combinations(
    recent_lines: DataFrame, target: int, max_size: int = 5
) -> DataFrame:
    """Find each owner's subsets of recent lines that sum to ``target``, with one row per subset and member."""
    pools = repartition_for_compute(
        build_pools(recent_lines, fields=["order_date", "title"]), *OWNER_KEY
    )
    subsets = find_subset_sums(
        pools.withColumn("amount", F.lit(target).cast("bigint")), max_size
    )
    members = subsets.withColumn("line_ids", member_ids()).select(
        "*", F.inline(member_lines())
    )
    return members.select("owner_id", "line_ids", "line_count", *MEMBER_FIELDS)


def explain_charges(
    charges: DataFrame, recent_lines: DataFrame, max_size: int = 3
) -> DataFrame:
    """Return one row per charge and subset of recent lines that sums to it, with ``line_ids``, ``line_count`` and ``ids``."""
    subsets = find_subset_sums(with_pools(charges, build_pools(recent_lines)), max_size)
    subsets = subsets.select(
        *charges.columns, "line_count", member_lines("line_id").alias("ids")
    )
    return subsets.withColumn("line_ids", format_id_list(F.col("ids")))


def unexplained_charges(charges: DataFrame, subsets: DataFrame) -> DataFrame:
    """Return the charges that have no row in ``subsets``."""
    return charges.join(subsets, TRANSACTION_KEY, "left_anti")


def suggest_sets(
    charges: DataFrame, recent_lines: DataFrame, max_size: int = 3
) -> DataFrame:
    """Return the ``explain_charges`` rows, plus one row with ``line_count`` 0 for each unmatched charge."""
    subsets = explain_charges(charges.select(*CHARGE_KEY), recent_lines, max_size).drop(
        "amount"
    )
    return charges.join(subsets, TRANSACTION_KEY, "left").withColumn(
        "line_count", F.zeroifnull("line_count")
    )


def with_members(suggestions: DataFrame, recent_lines: DataFrame) -> DataFrame:
    """Explode the ``suggest_sets`` output to one row per member, with its date, title and price."""
    members = suggestions.withColumn("line_id", F.explode_outer("ids")).drop("ids")
    return skew_join(
        members, recent_lines.select(*OWNER_KEY, *MEMBER_FIELDS), LINE_KEY, "left"
    )


def load_search_inputs(
    files: DataFrame, responses: DataFrame, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Load the charges and recent lines to search from each owner's latest response and latest date-named item report.

    Charge recency is relative to the fetch date, and charges carry the report's ``file_id``. Line ids are record numbers.
    """
    latest_reports = materialize(get_latest_reports(files, ITEMS, "range_prefix"))
    charges = filters.non_transfer_charges(
        get_latest_ledger(responses), rules.card_account
    )
    charges = charges.where(
        F.col("txn_date")
        >= F.date_sub(F.col("fetched_at").cast("date"), rules.recent_days)
    )
    charges = skew_join(
        charges.select(*CHARGE_KEY), latest_reports.select(*FILE_KEY), OWNER_KEY
    )
    return materialize(charges), recent_items(
        type_report(parse_report_rows(latest_reports, ITEMS)), rules.pool_size
    )


def count_by_size(
    charges: DataFrame, recent_lines: DataFrame, max_size: int
) -> DataFrame:
    """Count the matching subsets per charge and subset size, and return the one with the smallest ids."""
    subsets = find_subset_sums(
        with_pools(charges.select(*CHARGE_KEY), build_pools(recent_lines)), max_size
    )
    size_counts = subsets.groupBy(*CHARGE_KEY, "line_count", "lines").agg(
        F.count("*").alias("combination_count"), F.max("members").alias("members")
    )
    return size_counts.select(
        *CHARGE_KEY,
        "line_count",
        "combination_count",
        member_ids().alias("first_line_ids"),
    )


def explain_from_lookback(
    charges: DataFrame, lines: DataFrame, rules: Rules
) -> DataFrame:
    """Return one row per charge and subset that sums to it, using the lines ordered in that charge's lookback window."""
    charges = charges.select(*DATED_CHARGE_KEY)
    pools = build_lookback_pools(lines, charges, rules.lookback_days, rules.pool_size)
    subsets = find_subset_sums(
        with_pools(charges, pools, [*OWNER_KEY, "txn_date"]), rules.max_set_size
    )
    order_ids = F.array_distinct(F.array_compact(member_lines("order_id")))
    return subsets.select(
        *CHARGE_KEY,
        member_ids().alias("line_ids"),
        "line_count",
        F.size(order_ids).alias("order_count"),
    )


def find_nearest_sums(
    charges: DataFrame, recent_lines: DataFrame, max_size: int
) -> DataFrame:
    """Return the charges with no exact match, each with its nearest subset sum (the lower one on a tie)."""
    pooled = with_pools(charges, build_pools(recent_lines), how="left")
    # The nearest subset cannot be further off than the best single line, so that difference bounds the search.
    tolerance = F.array_min(
        F.transform("prices", lambda price: F.abs(F.col("amount") - price))
    )
    pooled = pooled.withColumns(
        {"pool_size": F.zeroifnull(F.array_size("prices")), "single_miss": tolerance}
    )
    residual = F.col("rest")
    nearest = (
        find_subset_sums(pooled, max_size, F.col("single_miss"))
        .groupBy(*DATED_CHARGE_KEY, "pool_size")
        .agg(
            F.min_by(residual, 2 * F.abs(residual) + (residual < 0).cast("int")).alias(
                "difference"
            )
        )
    )
    unmatched = nearest.where(F.col("difference") != 0)
    without_pool = pooled.where(F.col("pool_size") == 0).select(
        *DATED_CHARGE_KEY, "pool_size"
    )
    return unmatched.unionByName(without_pool, allowMissingColumns=True).select(
        *DATED_CHARGE_KEY,
        "pool_size",
        (F.col("amount") - F.col("difference")).alias("nearest_total"),
        "difference",
    )


def rank_lines_by_support(subsets: DataFrame) -> DataFrame:
    """Rank each charge's lines by how many of its subsets contain them, and count the other charges that use them."""
    members = subsets.select(
        *TRANSACTION_KEY, F.posexplode_outer("ids").alias("place", "line_id")
    )
    charge_window = Window.partitionBy(*TRANSACTION_KEY)
    support = materialize(
        members.groupBy(*TRANSACTION_KEY, "line_id")
        .agg(
            F.count_if(F.col("place") == 0).alias("sets_led"),
            F.count("*").alias("support_count"),
        )
        .withColumn("combination_count", F.sum("sets_led").over(charge_window))
        .withColumn(
            "support_rank",
            F.rank().over(charge_window.orderBy(F.desc("support_count"))),
        )
    )
    conflict_counts = support.groupBy(*LINE_KEY).agg(
        (F.count("*") - 1).alias("rival_charges")
    )
    return skew_join(support, conflict_counts, LINE_KEY).select(
        *TRANSACTION_KEY,
        "line_id",
        "combination_count",
        "support_count",
        (F.col("support_count") / F.col("combination_count")).alias("support_share"),
        "support_rank",
        "rival_charges",
    )


def assign_disjoint(
    charges: DataFrame, recent_lines: DataFrame, rules: Rules
) -> DataFrame:
    """Assign each charge, oldest first, its smallest subset that is disjoint from those already assigned.

    Charges with the same amount have the same subsets, so once one is blocked, all later ones are too. At most
    ``pool_size`` of them can therefore be assigned, which bounds the input to each owner's sequential greedy pass.
    """
    eligible_charges = top_per_group(
        charges, AMOUNT_KEY, ["txn_date", "txn_id"], rules.pool_size, "place"
    )
    pools = build_pools(recent_lines)
    subsets = find_subset_sums(with_pools(eligible_charges, pools), rules.max_set_size)
    option = F.struct(
        "txn_date",
        "txn_id",
        "line_count",
        (-F.col("members")).alias("id_order"),
        "members",
    )
    assignments = subsets.groupBy(*OWNER_KEY, "lines").agg(
        _select_disjoint_sets(F.sort_array(F.collect_list(option))).alias("taken"),
        F.collect_set("amount").alias("explained"),
    )
    joined = skew_join(charges, assignments, OWNER_KEY, "left").withColumn(
        "members", F.try_element_at("taken", "txn_id")
    )
    is_assigned = F.col("members").isNotNull()
    has_match = F.array_contains("explained", F.col("amount"))
    return joined.select(
        *CHARGE_KEY,
        F.when(is_assigned, "assigned")
        .when(has_match, "blocked")
        .otherwise("unexplained")
        .alias("outcome"),
        F.when(is_assigned, member_ids()).alias("line_ids"),
        F.zeroifnull(F.bit_count("members")).alias("line_count"),
    )


def count_all_sizes(
    charges: DataFrame, recent_lines: DataFrame, pool_size: int
) -> DataFrame:
    """Count the subsets of any size that sum to each charge, and report the smallest size as ``fewest_lines``.

    ``recent_lines`` has at most ``pool_size`` lines per owner. A pool's sums are enumerated once per amount bucket.
    """
    if pool_size > MAX_UNRESTRICTED_POOL:
        raise InputError(
            f"Sets of any size can be counted with a pool_size of up to {MAX_UNRESTRICTED_POOL}"
        )
    buckets = charges.groupBy(
        *OWNER_KEY, F.floor(F.col("amount") / _AMOUNT_RANGE).alias("range_no")
    )
    pooled = skew_join(
        buckets.agg(F.collect_set("amount").alias("amounts")),
        build_pools(recent_lines),
        OWNER_KEY,
    )
    return_type = "struct<sets: array<bigint>, fewest: array<int>>"
    subset_stats = kernels.apply_kernel(
        kernels.count_subsets, return_type, "prices", "amounts"
    ).alias("found")
    counts = repartition_for_compute(pooled, *OWNER_KEY, "range_no").select(
        *OWNER_KEY, F.col("amounts").alias("amount"), subset_stats
    )
    counts = counts.select(
        *OWNER_KEY, F.inline(F.arrays_zip("amount", "found.sets", "found.fewest"))
    )
    return skew_join(charges, counts, AMOUNT_KEY, "left").select(
        *CHARGE_KEY,
        F.nullifzero("fewest").alias("fewest_lines"),
        F.zeroifnull("sets").alias("combination_count"),
    )


def _select_disjoint_sets(options: Column) -> Column:
    """Greedily map each ``txn_id`` in the sorted options to its first subset whose lines are all unassigned."""

    def assign_if_disjoint(acc: Column, option: Column) -> Column:
        is_disjoint = acc["used"].bitwiseAND(option["members"]) == 0
        assignments = F.map_concat(
            acc["taken"], F.create_map(option["txn_id"], option["members"])
        )
        updated = F.struct(
            (acc["used"] + option["members"]).alias("used"), assignments.alias("taken")
        )
        return F.when(
            is_disjoint & ~F.map_contains_key(acc["taken"], option["txn_id"]), updated
        ).otherwise(acc)

    initial = F.expr("struct(0L AS used, CAST(map() AS MAP<STRING, BIGINT>) AS taken)")
    return F.aggregate(options, initial, assign_if_disjoint, lambda acc: acc["taken"])
