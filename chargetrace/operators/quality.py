"""Data quality checks for loaded reports, ledger fetches and the ledger itself."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.dates import read_date
from chargetrace.functions.money import read_currency
from chargetrace.functions.names import DATE_KEYWORDS, MONEY_KEYWORDS
from chargetrace.functions.text import is_blank
from chargetrace.functions.transactions import (
    has_transfer_payee,
    is_transfer,
    split_count,
    split_total,
)
from chargetrace.keys import CHARGE_KEY, OWNER_KEY
from chargetrace.operators.normalize import find_text_columns
from chargetrace.operators.skew import (
    OrderedGroups,
    has_hot_key,
    latest_per_group,
    skew_join,
)
from chargetrace.sources.reports import ReportKind
from chargetrace.sources.responses import (
    GOOD_OUTCOME,
    RESPONSE_RECENCY_COLUMNS,
    parse_responses,
)


def with_validation_errors(report: DataFrame, kind: ReportKind) -> DataFrame:
    """Add a ``faults`` column to a raw report, listing the required cells that are missing or unparseable."""
    return report.withColumn("faults", F.array_compact(_validate_cells(report, kind)))


def find_invalid_cells(report: DataFrame, kind: ReportKind) -> DataFrame:
    """Return one row per missing or unparseable required cell in a raw report."""
    checks = report.select(
        F.col(kind.row_id).alias("row_id"),
        "owner_id",
        F.inline(_validate_cells(report, kind)),
    )
    return checks.where(F.col("reason").isNotNull()).select(
        "row_id", "column_name", "owner_id", "reason", "raw_value"
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome and, for failures, the owner's next successful response."""
    response_stats = (
        parse_responses(responses)
        .groupBy("response_id", "owner_id", "fetched_at", "outcome")
        .agg(
            F.count("*").alias("deliveries"),
            F.max(F.array_size("transactions")).cast("bigint").alias("txn_count"),
        )
    )
    is_successful = F.col("outcome") == GOOD_OUTCOME
    fetches = OrderedGroups.of(
        response_stats,
        OWNER_KEY,
        RESPONSE_RECENCY_COLUMNS,
        has_hot_key(responses, OWNER_KEY),
    )
    return fetches.following(
        "next_good", F.when(is_successful, F.col("response_id"))
    ).rows.select(
        "response_id",
        "owner_id",
        "fetched_at",
        "deliveries",
        "outcome",
        "txn_count",
        F.when(~is_successful, F.col("next_good")).alias("recovered_by"),
    )


def failing_owners(audit: DataFrame) -> DataFrame:
    """Return the owners whose latest response in the ``audit_responses`` output failed."""
    latest = latest_per_group(audit, OWNER_KEY, *RESPONSE_RECENCY_COLUMNS)
    return latest.where(F.col("outcome") != GOOD_OUTCOME).select(
        *OWNER_KEY, "response_id", "fetched_at", "outcome"
    )


def split_integrity(ledger: DataFrame) -> DataFrame:
    """Check whether each transaction's stored splits sum to its amount."""
    splits = F.col("subtransactions")
    difference = F.col("amount") - F.col("split_total")
    verdict = (
        F.when(F.exists(splits["amount"], F.isnull), "missing_amount")
        .when(difference != 0, "unbalanced")
        .otherwise("balanced")
    )
    blank_memos = F.size(F.filter(splits["memo"], is_blank))
    split_txns = ledger.where(F.size(splits) > 0).select(
        *CHARGE_KEY, splits, split_count(), split_total()
    )
    return split_txns.withColumns(
        {"difference": difference, "verdict": verdict, "blank_memos": blank_memos}
    ).drop(splits)


def audit_transfers(ledger: DataFrame) -> DataFrame:
    """Check whether each transfer's other leg exists, references it and offsets its amount."""
    legs = ledger.where(is_transfer() | has_transfer_payee()).select(
        *CHARGE_KEY, "transfer_transaction_id"
    )
    other_legs = ledger.select(
        *OWNER_KEY,
        F.col("txn_id").alias("transfer_transaction_id"),
        F.col("txn_id").alias("other_txn_id"),
        F.col("amount").alias("other_amount"),
        F.col("transfer_transaction_id").alias("points_to"),
    )
    joined = skew_join(
        legs,
        other_legs,
        [*OWNER_KEY, "transfer_transaction_id"],
        "left",
        F.expr("txn_id != other_txn_id"),
    )
    verdict = (
        F.when(~is_transfer(), "payee_only")
        .when(F.col("other_txn_id").isNull(), "missing_leg")
        .when(~F.col("points_to").eqNullSafe(F.col("txn_id")), "one_way")
        .when(F.col("amount") != -F.col("other_amount"), "unequal")
        .otherwise("paired")
    )
    return joined.select(
        *CHARGE_KEY, "other_txn_id", "other_amount", verdict.alias("verdict")
    )


def _validate_cells(report: DataFrame, kind: ReportKind) -> Column:
    """Return an array with one element per required cell: its validation error, or null if it is valid."""
    parsers = {
        **dict.fromkeys(find_text_columns(report, DATE_KEYWORDS), read_date),
        **dict.fromkeys(find_text_columns(report, MONEY_KEYWORDS), read_currency),
    }

    def validate_column(name: str) -> Column:
        is_invalid = parsers[name](name).isNull() if name in parsers else is_blank(name)
        reason = (
            F.when(is_blank(name), "missing").otherwise("unreadable").alias("reason")
        )
        return F.when(
            is_invalid,
            F.struct(
                F.lit(name).alias("column_name"), reason, F.col(name).alias("raw_value")
            ),
        )

    return F.array(*map(validate_column, kind.required))
