"""Query plans that analyse spending by amount, period and category."""

from pyspark.sql import DataFrame, SparkSession

from chargetrace.incremental.summaries import refresh_monthly_sketches
from chargetrace.operators import filters, sketches, spending
from chargetrace.operators.reconcile import build_split_outcomes
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.session import new_work_dir
from chargetrace.sources.tables import Source, Tables


def monthly_reconciliation(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare shop report totals with card totals per owner and month, including the cumulative difference."""
    tables = Tables(spark, source)
    activity = filters.shop_activity(tables.ledger, rules.account_pattern)
    return spending.monthly_reconciliation(tables.shipments, activity)


def category_spend(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate spending by owner, month, category and group, including what is pending approval on the shop card."""
    tables = Tables(spark, source)
    return spending.category_spend(
        tables.ledger, tables.read("budget_categories"), rules.account_pattern
    )


def itemised_spend(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate uncategorised card spending by product group, using the orders matched by the split job."""
    tables = Tables(spark, source)
    return spending.itemised_spend(
        build_split_outcomes(*tables.books, rules), tables.lines
    )


def approx_charge_quantiles(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute approximate quantiles of card charge amounts per month and overall, to set review thresholds."""
    return sketches.charge_quantiles(
        filters.shop_outflows(Tables(spark, source).ledger, rules.account_pattern)
    )


def approx_distinct_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct owner, order and title counts per month and overall from incrementally updated sketches."""
    monthly_sketches = refresh_monthly_sketches(
        new_work_dir(spark, "sketches"), Tables(spark, source).lines
    )
    return sketches.distinct_estimates(monthly_sketches)


def frequent_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find totals so frequent across owners that matching on amount alone is unreliable."""
    return sketches.frequent_amounts(Tables(spark, source).shipments)
