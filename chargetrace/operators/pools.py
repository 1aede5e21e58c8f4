"""Candidate pools of recent lines, and subset-sum search over them.

A pool is one row of short arrays, so it can be joined to any number of charges and the charges partitioned evenly:

* ``lines``: its lines with a non-null price, in ``line_id`` order;
* ``prices``: their prices, ascending;
* ``bits``: for each price, the bit that represents its line in a subset bitmask.

Lower line ids get higher bits, so among equal-sized subsets a larger bitmask has a lexicographically smaller id list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.text import format_id_list
from chargetrace.keys import OWNER_KEY
from chargetrace.operators.matching import band_join
from chargetrace.operators.skew import top_per_group
from chargetrace.rules import MAX_POOL_SIZE


def recent_items(lines: DataFrame, pool_size: int = 30) -> DataFrame:
    """Return each owner's most recent lines, ranked in ``pool_no``. Null dates sort last."""
    return top_per_group(
        lines,
        OWNER_KEY,
        [F.desc_nulls_last("order_date"), "line_id"],
        pool_size,
        "pool_no",
    )


def build_pools(
    lines: DataFrame, keys: Sequence[str] = OWNER_KEY, fields: Sequence[str] = ()
) -> DataFrame:
    """Build one pool per group of at most ``MAX_POOL_SIZE`` lines. Extra ``fields`` are included in ``lines``."""
    collected_lines = F.collect_list(F.struct("line_id", "item_total", *fields))
    return _prepare_pools(lines.groupBy(*keys).agg(collected_lines.alias("lines")))


def build_lookback_pools(
    lines: DataFrame, charges: DataFrame, lookback_days: int, pool_size: int
) -> DataFrame:
    """Build one pool per owner and charge ``txn_date`` from the latest lines in the lookback window ending that day."""
    day_keys = [*OWNER_KEY, "order_date"]
    dated_lines = lines.withColumn("order_date", evaluate_once("order_date")).where(
        F.col("order_date").isNotNull()
    )
    line = F.expr(
        "struct(-unix_date(order_date) AS age, struct(line_id, item_total, order_id) AS line)"
    )
    top_per_day = top_per_group(dated_lines, day_keys, ["line_id"], pool_size, "place")
    daily_lines = top_per_day.groupBy(*day_keys).agg(F.collect_list(line).alias("day"))
    lookback_lines = band_join(
        charges.select(*OWNER_KEY, "txn_date").distinct(),
        daily_lines,
        0,
        lookback_days - 1,
        keys=OWNER_KEY,
    )
    latest_lines = F.slice(
        F.sort_array(F.flatten(F.collect_list("day"))), 1, pool_size
    )["line"]
    return _prepare_pools(
        lookback_lines.groupBy(*OWNER_KEY, "txn_date").agg(latest_lines.alias("lines"))
    )


def find_subset_sums(
    df: DataFrame, max_size: int, tolerance: Column | None = None
) -> DataFrame:
    """Expand rows with a pool and an ``amount`` to the subsets of up to ``max_size`` lines that sum to that amount.

    Each subset has a ``line_count``, a ``members`` bitmask, and a residual ``rest``: the amount minus the subset's sum,
    which is within ``tolerance`` of zero.

    This is a branch-and-bound search written as nested generators, which Spark compiles into nested loops with no
    shuffle and no intermediate rows. Prices are selected in ascending order, so the remaining ones lie between the
    current price and the maximum. That bound also holds for zero and negative prices.
    """
    tolerance = F.lit(0) if tolerance is None else tolerance
    residual = F.col("rest")
    price = F.col("_price")
    position = F.col("_place")
    df = df.withColumn(
        "line_count", F.explode(F.lit(list(range(1, max_size + 1))))
    ).withColumns(
        {
            "rest": F.col("amount"),
            "members": F.lit(0).cast("bigint"),
            "_last_place": F.lit(-1),
            "_highest": F.array_max("prices"),
        }
    )
    df = df.where(F.col("line_count") <= F.size("prices"))
    for num_remaining in range(max_size, 0, -1):
        # Smaller subsets start at a later iteration and pass through this one with a null position.
        candidates = F.posexplode_outer(
            F.when(F.col("line_count") >= num_remaining, F.col("prices"))
        )
        is_feasible = (price * num_remaining <= residual + tolerance) & (
            price + F.col("_highest") * (num_remaining - 1) >= residual - tolerance
        )
        next_state = {
            "rest": residual - F.zeroifnull(price),
            "members": F.col("members") + F.zeroifnull(F.get("bits", position)),
            "_last_place": F.coalesce(position, "_last_place"),
        }
        df = (
            df.select("*", candidates.alias("_place", "_price"))
            .where(
                position.isNull() | ((position > F.col("_last_place")) & is_feasible)
            )
            .withColumns(next_state)
            .drop("_place", "_price")
        )
    # Prevent downstream filters on members from being pushed down into the innermost loop.
    return df.withColumn("members", evaluate_once("members")).drop(
        "_last_place", "_highest"
    )


def member_lines(field: str | None = None) -> Column:
    """Return the pool's ``lines`` selected by the ``members`` bitmask, or just one field of each."""
    lines = F.col("lines") if field is None else F.col("lines")[field]
    return F.filter(
        lines, lambda _, position: F.col("members").bitwiseAND(_line_bit(position)) != 0
    )


def member_ids() -> Column:
    """Return the line ids selected by the ``members`` bitmask, comma-separated in ascending order."""
    return format_id_list(member_lines("line_id"))


def _line_bit(position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), MAX_POOL_SIZE - 1 - position
    )


def _prepare_pools(df: DataFrame) -> DataFrame:
    def to_price_struct(line: Column, position: Column) -> Column:
        return F.struct(
            line["item_total"].alias("price"), _line_bit(position).alias("bit")
        )

    valid_lines = F.sort_array(
        F.filter("lines", lambda line: line["item_total"].isNotNull())
    )
    size_error = F.raise_error(f"A pool may have up to {MAX_POOL_SIZE} lines")
    return (
        df.withColumn(
            "lines",
            F.when(F.size("lines") > MAX_POOL_SIZE, size_error).otherwise(valid_lines),
        )
        .withColumn(
            "_by_price",
            evaluate_once(F.sort_array(F.transform("lines", to_price_struct))),
        )
        .withColumns(
            {"prices": F.col("_by_price.price"), "bits": F.col("_by_price.bit")}
        )
        .drop("_by_price")
    )
