"""Readiness checks for the memo job's inputs: the latest downloads and the latest ledger fetch.

The job selects each owner's latest files by timestamp without validating them. Re-downloading an old period, or a fetch
that starts too late, therefore silently loses matches. These checks flag that up front and suggest what to use or fetch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.dates import read_date
from chargetrace.functions.evaluation import evaluate_once
from chargetrace.keys import OWNER_KEY
from chargetrace.operators import filters
from chargetrace.operators.downloads import get_latest_report_rows
from chargetrace.operators.reconcile import get_memo_candidates
from chargetrace.operators.skew import latest_per_group, skew_join
from chargetrace.rules import Rules
from chargetrace.session import materialize
from chargetrace.sources import reports
from chargetrace.sources.reports import FILE_RECENCY_COLUMNS, ITEMS, ORDERS
from chargetrace.sources.responses import (
    GOOD_OUTCOME,
    RESPONSE_RECENCY_COLUMNS,
    get_latest_transactions,
    parse_responses,
)

_FILE_KIND_KEYS = [*OWNER_KEY, "file_kind"]


def audit_snapshots(files: DataFrame) -> DataFrame:
    """Return each owner's latest report of each kind, with the first ``verdict`` that applies.

    A report is ``stale`` if an older file has later orders, ``cut_off`` if its last record is malformed, ``tied`` if a
    file with different content has the same timestamp, and ``sound`` otherwise. ``better_file_id`` is the file with the
    latest order date, preferring complete and then newer files, or null if that is the same file. Only per-file
    summaries are shuffled.
    """
    by_recency = F.struct(
        *FILE_RECENCY_COLUMNS, "file_name", "record_count", "last_order_date", "whole"
    )
    by_coverage = F.struct("last_order_date", "whole", *FILE_RECENCY_COLUMNS)
    per_timestamp = _summarize_reports(files).groupBy(*_FILE_KIND_KEYS, "modified_at")
    per_timestamp = per_timestamp.agg(
        F.max(by_recency)
        .withField("tied", F.min("digest") != F.max("digest"))
        .alias("newest"),
        F.max(by_coverage).alias("best"),
    )
    selected_files = per_timestamp.groupBy(*_FILE_KIND_KEYS).agg(
        F.max("newest").alias("newest"), F.max("best").alias("best")
    )
    verdict = (
        F.when(
            ~F.col("best.last_order_date").eqNullSafe(F.col("newest.last_order_date")),
            "stale",
        )
        .when(~F.col("newest.whole"), "cut_off")
        .when(F.col("newest.tied"), "tied")
        .otherwise("sound")
    )
    return selected_files.select(
        *OWNER_KEY,
        F.col("file_kind").alias("report_kind"),
        *(
            f"newest.{name}"
            for name in (
                "file_id",
                "file_name",
                "modified_at",
                "record_count",
                "last_order_date",
            )
        ),
        verdict.alias("verdict"),
        F.nullif(F.col("best.file_id"), F.col("newest.file_id")).alias(
            "better_file_id"
        ),
    )


def plan_fetches(files: DataFrame, responses: DataFrame, rules: Rules) -> DataFrame:
    """Return the required ledger date range and fetch action for each owner whose latest reports share an order.

    The ``action`` is ``first_fetch`` without a successful response, ``reach_back`` if the latest starts after
    ``since_date``, ``fetch_again`` if it was fetched on or before ``until_date``, and ``none`` otherwise.
    ``missed_charges`` counts pending charges from ``since_date`` onward that are in older responses but not the latest.
    """
    candidates = get_memo_candidates(
        get_latest_report_rows(files, ITEMS), get_latest_report_rows(files, ORDERS)
    )
    date_ranges = candidates.groupBy(*OWNER_KEY).agg(
        F.date_sub(F.min("order_date"), rules.margin_days).alias("since_date"),
        F.date_add(F.max("order_date"), rules.band_days).alias("until_date"),
    )
    successful = parse_responses(responses).where(F.col("outcome") == GOOD_OUTCOME)
    successful = successful.selectExpr(
        *OWNER_KEY, "response_id", "since_date AS fetched_since", "fetched_at"
    )
    plan = materialize(
        date_ranges.join(
            latest_per_group(successful, OWNER_KEY, *RESPONSE_RECENCY_COLUMNS),
            OWNER_KEY,
            "left",
        )
    )

    pending = filters.pending_charges(
        get_latest_transactions(responses), rules.account_pattern
    )
    pending = pending.selectExpr(*OWNER_KEY, "txn_date", "response_id AS last_seen_in")
    missed = skew_join(
        pending,
        plan,
        OWNER_KEY,
        where=F.expr("txn_date >= since_date AND last_seen_in != response_id"),
    )
    action = (
        F.when(F.col("response_id").isNull(), "first_fetch")
        .when(F.col("fetched_since") > F.col("since_date"), "reach_back")
        .when(F.col("fetched_at").cast("date") <= F.col("until_date"), "fetch_again")
        .otherwise("none")
    )
    with_counts = plan.join(missed.groupBy(*OWNER_KEY).count(), OWNER_KEY, "left")
    return with_counts.select(
        *plan.columns,
        action.alias("action"),
        F.zeroifnull("count").alias("missed_charges"),
    )


def _summarize_reports(files: DataFrame) -> DataFrame:
    """Return each report's ``digest``, valid record count, last order date and whether it ends intact (``whole``)."""
    file_columns = [*_FILE_KIND_KEYS, *FILE_RECENCY_COLUMNS, "file_name", "digest"]
    report_files = reports.filter_reports(files, ITEMS, ORDERS).withColumn(
        "digest", evaluate_once(F.sha2("csv_text", 256))
    )
    records = reports.with_cells(
        reports.split_records(report_files),
        ["order_date"],
        [*file_columns, "record_no", "broken"],
    )
    is_valid = (F.col("record_no") > 0) & ~F.col("broken")
    return records.groupBy(*file_columns).agg(
        F.count_if(is_valid).alias("record_count"),
        F.max(F.when(is_valid, read_date("order_date"))).alias("last_order_date"),
        F.max_by(is_valid | (F.col("record_no") == 0), "record_no").alias("whole"),
    )
