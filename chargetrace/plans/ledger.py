"""Queries that load, list and validate ledger transactions."""

from pyspark.sql import DataFrame, SparkSession

from chargetrace.functions.transactions import is_open_on, split_count, split_total
from chargetrace.operators import (
    edits,
    exclusions,
    filters,
    payees,
    quality,
    readiness,
    workload,
)
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.sources.responses import get_fetched_transactions
from chargetrace.sources.tables import Source, Tables


def read_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the ledger service's successful responses to one typed row per response and transaction."""
    transactions = get_fetched_transactions(Tables(spark, source).responses)
    return transactions.select("*", split_count(), split_total()).drop(
        "fetched_at", "subtransactions"
    )


def ledger_response_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check every ledger fetch for errors and truncated bodies, and link each failure to its successful retry."""
    return quality.audit_responses(Tables(spark, source).responses)


def ledger_fetch_plan(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Plan ledger fetches by comparing the dates required by each owner's latest reports with those already fetched."""
    tables = Tables(spark, source)
    return readiness.plan_fetches(tables.files, tables.responses, rules)


def ledger_field_history(spark: SparkSession, source: Source) -> DataFrame:
    """List the version history of edited memos, flags, categories and approvals, so that old values can be restored."""
    tables = Tables(spark, source)
    return edits.build_field_history(tables.ledger, tables.read("ledger_edits"))


def ledger_edit_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """List rejected edits with the reason: unknown field, invalid value or missing transaction."""
    tables = Tables(spark, source)
    return edits.get_rejected_edits(tables.read("ledger_edits"), tables.ledger)


def review_view(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List recent unapproved transactions across all accounts for manual review, with amounts in currency units."""
    return filters.awaiting_review(
        Tables(spark, source).ledger, rules.as_of, rules.recent_days
    )


def charges_excluding_payee(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List unapproved card charges since a fixed date, excluding the subscription payee that never has an order."""
    ledger = filters.filter_ledger_since(
        Tables(spark, source).ledger, rules.listing_since
    )
    charges = filters.charges_excluding_payee(
        ledger, rules.card_account, rules.excluded_payee
    )
    return filters.review_view(charges, ["payee_name"])


def payee_exclusions(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find payees on the shop's accounts that never have an order, based on each owner's and other owners' history."""
    tables = Tables(spark, source)
    outflows = filters.shop_outflows(tables.ledger, rules.account_pattern)
    return exclusions.compute_payee_exclusions(outflows, tables.shipments, rules)


def charges_awaiting_orders(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List unapproved card charges since a fixed date, excluding all payees identified as never having an order."""
    ledger = filters.filter_ledger_since(
        Tables(spark, source).ledger, rules.listing_since
    )
    charges = filters.review_view(
        ledger.where(is_open_on(rules.card_account)), ["payee_name"]
    )
    return exclusions.drop_excluded_payees(
        charges, payee_exclusions(spark, source, rules)
    )


def charge_queues(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise which transactions the memo, split and combination jobs select, and where they overlap."""
    return workload.charge_queues(Tables(spark, source).ledger, rules)


def split_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the splits stored in the ledger sum to their parent transaction amounts."""
    return quality.split_integrity(Tables(spark, source).ledger)


def transfer_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the transfers excluded from matching: both legs must exist, reference each other and net to zero."""
    return quality.audit_transfers(Tables(spark, source).ledger)


def payee_alias_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group each payee's aliases under its most frequent spelling, so that payee filters match all variants."""
    return payees.group_payee_aliases(Tables(spark, source).ledger)
