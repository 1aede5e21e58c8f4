"""Assign order entries to charges, with each entry assigned to at most one charge.

Interchangeable rows are counted rather than joined pairwise:

* A *charge group* is an owner's charges with the same amount and date. ``wanted`` is its size, and ``slot`` indexes it.
* A *candidate* is an ``order_id`` and the positions (``places``) of a subset of its entries. Candidates that match any
  charge equally well share a *bucket* (``shelf``), whose capacity (``stock``) is its candidate count.
* An *offer* lists the buckets (``shelves``) that could each supply one candidate to ``units`` of a group's charges.
* An *option* assigns specific entries (``picks``) to one slot. A higher ``penalty`` means a less plausible match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargetrace.keys import AMOUNT_KEY, CHARGE_DAY_KEY, OWNER_KEY
from chargetrace.operators import kernels
from chargetrace.operators.skew import (
    OrderedGroups,
    has_hot_key,
    find_hot_keys,
    skew_join,
    split_hot_groups,
    repartition_for_compute,
)
from chargetrace.session import materialize_as_parquet

BUCKET_KEYS = [*OWNER_KEY, "shelf"]
OFFER_COLUMNS = [*CHARGE_DAY_KEY, "wanted", "penalty", "rounding", "shelves", "units"]
OPTION_COLUMNS = [*CHARGE_DAY_KEY, "slot", "penalty", "rounding", "method", "picks"]

# The resources an option claims, scoped to its owner: its entries and its slot.
_CLAIMS_EXPR = """array_append(
    flatten(transform(picks, pick -> transform(pick.places, place -> concat_ws(' ', place, pick.order_id)))),
    concat_ws(' ', 'slot', slot, amount, txn_date))"""


def allocate_buckets(links: DataFrame) -> DataFrame:
    """Build offers for as many charges per amount as capacity allows, given all links from charge groups to buckets.

    An amount has one charge group per day, so task memory does not grow with the number of charges or orders. An amount
    with a single charge group that its best bucket can cover is uncontested, and skips the Python kernel.
    """
    link = F.struct("penalty", "txn_date", "shelf", "rounding", "wanted", "stock")
    links_by_amount = links.groupBy(*AMOUNT_KEY).agg(
        F.sort_array(F.collect_list(link)).alias("links")
    )
    is_uncontested = F.expr(
        "array_min(links.txn_date) = array_max(links.txn_date) AND links[0].wanted <= links[0].stock"
    )
    allocated_units = kernels.apply_kernel(
        kernels.share_stock,
        "array<bigint>",
        *(f"links.{name}" for name in ("txn_date", "wanted", "shelf", "stock")),
    )
    uncontested = links_by_amount.where(is_uncontested).withColumn(
        "used", F.expr("array(links[0].wanted)")
    )
    allocations = uncontested.union(
        links_by_amount.where(~is_uncontested).withColumn("used", allocated_units)
    )
    offers = allocations.select(
        *AMOUNT_KEY,
        F.inline(
            F.zip_with("links", "used", lambda link, n: link.withField("units", n))
        ),
    )
    return (
        offers.where("units > 0")
        .withColumn("shelves", F.array(F.struct("shelf", "stock")))
        .select(*OFFER_COLUMNS)
    )


def expand_offers_to_options(
    offers: DataFrame, candidates: DataFrame, hot: bool
) -> DataFrame:
    """Expand each offer to one option per unit. Candidates and slots go to the best offers first, then wrap around.

    ``hot`` indicates that a bucket may have too many candidates for one task. It never affects the result.
    """

    def sum_preceding_units(keys: list[str], *order_by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy("penalty", *order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum("units").over(window))

    offer_buckets = (
        offers.withColumn("legs", F.size("shelves"))
        .withColumn(
            "first_slot", sum_preceding_units([*CHARGE_DAY_KEY, "legs"], "shelves")
        )
        .select("*", F.inline("shelves"))
        .withColumn(
            "given", sum_preceding_units(BUCKET_KEYS, "amount", "txn_date", "shelves")
        )
    )
    bucket_members = candidates.select(*BUCKET_KEYS, "order_id", "places", "method")
    bucket_members = (
        OrderedGroups.of(
            bucket_members, BUCKET_KEYS, ["order_id", "places", "method"], hot
        )
        .number("basket_no")
        .rows
    )
    unit_idx = F.expr("pmod(basket_no - 1 - given, stock)")
    slot = (F.col("first_slot") + unit_idx) % F.col("wanted")
    assigned = skew_join(
        bucket_members, offer_buckets, BUCKET_KEYS, where=unit_idx < F.col("units")
    ).withColumn("slot", slot)
    options = assigned.groupBy(
        *CHARGE_DAY_KEY, "slot", "penalty", "rounding", "shelves", "legs"
    ).agg(
        F.expr("IF(legs = 1, min(method), 'two_orders')").alias("method"),
        F.sort_array(F.collect_list(F.struct("order_id", "places"))).alias("picks"),
    )
    return options.where("size(array_distinct(picks.order_id)) = legs").select(
        *OPTION_COLUMNS
    )


def select_options_greedily(options: DataFrame, hot: bool) -> DataFrame:
    """Select options greedily by ascending penalty, skipping any whose slot or entries are already claimed.

    One task processes each owner's options. If ``hot``, owners with too many options are first reduced in parallel
    rounds that select every option ranked first on all its claims. This is equivalent (Blelloch, Fineman and Shun, 2012).
    """
    rank = F.struct("penalty", F.xxhash64("claims").alias("lot"), "method")
    options = options.withColumn("claims", F.expr(_CLAIMS_EXPR)).withColumn(
        "rank", rank
    )
    selected = []
    if hot and not (hot_keys := find_hot_keys(options, OWNER_KEY)).isEmpty():
        hot_options, options = split_hot_groups(options, hot_keys)
        hot_options = materialize_as_parquet(
            repartition_for_compute(hot_options, *CHARGE_DAY_KEY, "slot")
        )
        while has_hot_key(hot_options, OWNER_KEY):
            claims = _explode_claims(hot_options)
            top_rank_counts = (
                claims.groupBy(*OWNER_KEY, "claim")
                .agg(F.min("rank").alias("rank"))
                .groupBy(*OWNER_KEY, "rank")
                .count()
            )
            selected.append(
                materialize_as_parquet(
                    hot_options.join(top_rank_counts, [*OWNER_KEY, "rank"]).where(
                        "count = size(claims)"
                    )
                )
            )
            resolved_claims = skew_join(
                claims,
                _explode_claims(selected[-1]).drop("rank"),
                [*OWNER_KEY, "claim"],
                "left_semi",
            )
            hot_options = materialize_as_parquet(
                hot_options.join(resolved_claims, [*OWNER_KEY, "rank"], "left_anti")
            )
        options = options.unionByName(hot_options)

    sorted_options = F.sort_array(
        F.collect_list(F.struct("rank", "claims", *OPTION_COLUMNS))
    ).alias("queue")
    selection_mask = kernels.apply_kernel(
        kernels.first_come, "array<boolean>", "queue.claims"
    )
    options_by_owner = (
        options.groupBy(*OWNER_KEY)
        .agg(sorted_options)
        .withColumn("served", selection_mask)
    )
    selected.append(
        options_by_owner.selectExpr("inline(filter(queue, (option, at) -> served[at]))")
    )
    return reduce(DataFrame.union, (df.select(*OPTION_COLUMNS) for df in selected))


def _explode_claims(options: DataFrame) -> DataFrame:
    return options.select(*OWNER_KEY, "rank", F.explode("claims").alias("claim"))
