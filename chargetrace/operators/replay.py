"""Replay the memo job at every ledger fetch and track how each run changes the memos from earlier runs.

All runs execute in a single query plan. Runs that use the same two reports share their order memos and amounts, so a
report is parsed once and matched once per pair, regardless of how many fetches follow it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.keys import OWNER_KEY, TRANSACTION_KEY
from chargetrace.operators.filters import pending_charges
from chargetrace.operators.normalize import type_report
from chargetrace.operators.reconcile import memo_outcomes
from chargetrace.operators.skew import (
    OrderedGroups,
    has_hot_key,
    latest_per_group,
    skew_join,
)
from chargetrace.rules import Rules
from chargetrace.session import materialize
from chargetrace.sources.reports import (
    ITEMS,
    ORDERS,
    ReportKind,
    filter_reports,
    parse_valid_records,
)
from chargetrace.sources.responses import (
    RESPONSE_RECENCY_COLUMNS,
    flatten_transactions,
    get_successful_responses,
)

_RUN_KEYS = [*OWNER_KEY, "response_id"]
_FILE_ID_COLUMN_BY_KIND = {ITEMS: "item_file_id", ORDERS: "order_file_id"}
_FILE_ID_COLUMNS = list(_FILE_ID_COLUMN_BY_KIND.values())
LOG_COLUMNS = [
    *_RUN_KEYS,
    "txn_id",
    *_FILE_ID_COLUMNS,
    "amount",
    "match_count",
    "memo",
    "flag_color",
    "previous_memo",
    "effect",
]


def build_memo_runs(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per successful response, with the owner's latest report of each kind at fetch time, or null."""
    file_events = filter_reports(files, ITEMS, ORDERS).selectExpr(
        *OWNER_KEY, "modified_at AS moment", "file_id", "file_kind"
    )
    fetch_events = (
        get_successful_responses(responses)
        .selectExpr(*_RUN_KEYS, "fetched_at AS moment")
        .distinct()
    )
    events = materialize(
        file_events.unionByName(fetch_events, allowMissingColumns=True)
    )
    # File events have a null response id, so they sort before a fetch with the same timestamp.
    history = OrderedGroups.of(events, OWNER_KEY, ["moment", "response_id", "file_id"])
    for kind, name in _FILE_ID_COLUMN_BY_KIND.items():
        history = history.previous(
            name, F.when(F.col("file_kind") == kind.name, F.col("file_id"))
        )
    return history.rows.where("response_id IS NOT NULL").selectExpr(
        *_RUN_KEYS, "moment AS fetched_at", *_FILE_ID_COLUMNS
    )


def get_skipped_runs(runs: DataFrame) -> DataFrame:
    """Return the runs from ``build_memo_runs`` that occurred before their owner had both reports."""
    return runs.where("item_file_id IS NULL OR order_file_id IS NULL")


def replay_runs(
    runs: DataFrame, files: DataFrame, responses: DataFrame, rules: Rules
) -> DataFrame:
    """Return one row per run and charge, with all of the charge's fields and ``LOG_COLUMNS``.

    ``runs`` comes from ``build_memo_runs`` and is read more than once. ``previous_memo`` is the last memo an earlier run
    sent for the charge. With multiple matches, the ``effect`` is ``held`` and nothing is sent. Otherwise it is ``first``
    for the first update, ``found`` or ``lost`` if a match has since appeared or disappeared, ``revised`` if the memo has
    changed, or ``same``.
    """
    complete_runs = runs.dropna(subset=_FILE_ID_COLUMNS).select(
        *_RUN_KEYS, F.struct(*_FILE_ID_COLUMNS).alias("reports")
    )
    pending = pending_charges(
        flatten_transactions(get_successful_responses(responses)), rules.account_pattern
    )
    charges = skew_join(
        pending.dropDuplicates([*_RUN_KEYS, "txn_id"]), complete_runs, _RUN_KEYS
    )
    # Matching never crosses owners, so using the report pair as a surrogate owner key isolates the runs.
    charges = materialize(
        charges.withColumns(
            {"owner_id": F.col("reports"), "real_owner": F.col("owner_id")}
        )
    )
    report_pairs = materialize(charges.select(*OWNER_KEY).distinct())
    lines = materialize(_parse_paired_reports(files, ITEMS, report_pairs))
    shipments = _parse_paired_reports(files, ORDERS, report_pairs)
    outcomes = memo_outcomes(lines, shipments, charges, rules).select("*", "owner_id.*")
    outcomes = outcomes.drop("owner_id", "order_memo").withColumnRenamed(
        "real_owner", "owner_id"
    )
    return _with_effects(outcomes, has_hot_key(runs, OWNER_KEY))


def get_last_sent_updates(replay_log: DataFrame) -> DataFrame:
    """Return each charge's latest row from ``replay_runs``, excluding held rows."""
    return latest_per_group(
        replay_log.where("effect != 'held'"), TRANSACTION_KEY, *RESPONSE_RECENCY_COLUMNS
    )


def _parse_paired_reports(
    files: DataFrame, kind: ReportKind, report_pairs: DataFrame
) -> DataFrame:
    """Return the typed rows of each pair's ``kind`` report. Parsing before the join avoids shuffling file contents."""
    records = type_report(
        parse_valid_records(filter_reports(files, kind), kind.required)
    )
    records = records.select(
        "file_id", F.col("record_no").alias(kind.row_id), *kind.required
    )
    return skew_join(
        records,
        report_pairs.select(
            *OWNER_KEY,
            F.col("owner_id")[_FILE_ID_COLUMN_BY_KIND[kind]].alias("file_id")
        ),
        ["file_id"],
    )


def _with_effects(outcomes: DataFrame, is_skewed: bool) -> DataFrame:
    is_sent = F.col("match_count") <= 1
    outcomes = outcomes.withColumns(
        {name: F.when(is_sent, F.col(name)) for name in ("memo", "flag_color")}
    )
    history = OrderedGroups.of(
        outcomes, TRANSACTION_KEY, RESPONSE_RECENCY_COLUMNS, is_skewed
    )
    with_previous = history.previous(
        "before", F.when(is_sent, F.struct("memo", "match_count"))
    ).rows
    effect = (
        F.when(~is_sent, "held")
        .when(F.col("before").isNull(), "first")
        .when(F.col("match_count") > F.col("before.match_count"), "found")
        .when(F.col("match_count") < F.col("before.match_count"), "lost")
        .when(F.col("memo") != F.col("before.memo"), "revised")
        .otherwise("same")
    )
    return with_previous.withColumns(
        {"previous_memo": F.col("before.memo"), "effect": effect}
    ).drop("before")
