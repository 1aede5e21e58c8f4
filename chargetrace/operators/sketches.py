"""Statistics across all owners, computed from fixed-size sketches that are built map-side before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.dates import month_start
from chargetrace.functions.evaluation import evaluate_once

ALL_PERIODS = "all"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The quantiles' relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^14 registers give distinct counts a standard error below one percent.
SKETCH_BITS = 14
# Key columns for each distinct count; the last column is nullable.
_DISTINCT = {
    "owner": ("owner_id",),
    "order": ("owner_id", "order_id"),
    "title": ("title",),
}


def charge_quantiles(outflows: DataFrame) -> DataFrame:
    """Compute the charge count and approximate quantiles of charge amounts, per month and overall."""
    estimates = F.percentile_approx(
        -F.col("amount"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
    by_period = outflows.select(_periods("txn_date"), "amount").groupBy("period_name")
    return by_period.agg(F.count("*").alias("charge_count"), *quantiles)


def monthly_sketches(lines: DataFrame, *keys: str) -> DataFrame:
    """Compute exact ``line_count`` and HyperLogLog sketches of owners, orders and titles by order month and ``keys``."""
    hashes = {
        name: F.when(F.col(columns[-1]).isNotNull(), F.xxhash64(*columns))
        for name, columns in _DISTINCT.items()
    }
    sketches = [
        F.hll_sketch_agg(key_hash, SKETCH_BITS).alias(f"{name}_sketch")
        for name, key_hash in hashes.items()
    ]
    dated_lines = lines.withColumn(
        "month_start", evaluate_once(month_start("order_date"))
    ).where(F.col("month_start").isNotNull())
    return dated_lines.groupBy(*keys, "month_start").agg(
        F.count("*").alias("line_count"), *sketches
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month and overall from any subset of ``monthly_sketches``, such as a month range."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).alias(f"{name}_count")
        for name in _DISTINCT
    ]
    by_period = sketches.select("*", _periods("month_start")).groupBy("period_name")
    return by_period.agg(F.sum("line_count").alias("line_count"), *estimates)


def frequent_amounts(shipments: DataFrame, inverse_support: int = 2000) -> DataFrame:
    """Return the totals that occur in at least ``1 / inverse_support`` of shipments.

    Totals have such low cardinality that counting them all is as cheap as a sketch, so the counts are exact.
    """
    counts = shipments.groupBy("total_charged").agg(
        F.count("total_charged").alias("estimated_count")
    )
    counts = counts.withColumn(
        "shipment_count", counts.agg(F.sum("estimated_count")).scalar()
    )
    return counts.where(
        (F.col("estimated_count") * inverse_support >= F.col("shipment_count"))
        & (F.col("estimated_count") > 0)
    )


def _periods(date_column: str) -> Column:
    month = F.substring(F.col(date_column).cast("string"), 1, len("YYYY-MM"))
    return F.explode(F.array(month, F.lit(ALL_PERIODS))).alias("period_name")
