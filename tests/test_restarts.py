"""Stateful jobs produce the same tables when input arrives incrementally and runs are interrupted."""

from datetime import datetime, timedelta
from random import Random
from unittest.mock import patch

import pytest

from chargetrace.cli import JOBS
from chargetrace.incremental.reconciliation import refresh_reconciliation
from chargetrace.jobs.run import Run
from chargetrace.plans.catalog import QUERIES
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.session import settings
from chargetrace.sources.schemas import TABLE_SCHEMAS
from chargetrace.sources.store import Snapshot, read_output
from chargetrace.sources.tables import Tables
from chargetrace.streaming import alerts, ledger, reports, sessions
from chargetrace.streaming.logs import PERIOD_DAYS, DayLog, collect_nearby_days
from tests.support import (
    assert_same_rows,
    make_charge,
    make_edit,
    june,
    append_rows,
    line,
    make_shipment,
    sql_rows,
    read_input_rows,
    write_tables,
)

CUTOFF = datetime(2021, 6, 1)
# Per job: the quarantine table, the reference SQL query, and the column values that select the expected rows.
QUARANTINE_SPECS = {
    "upsert_ledger": ("quarantine", "failed_responses", {}),
    "apply_ledger_edits": ("quarantine", "ledger_edit_rejects", {}),
    "stream_report_ingest": (
        "quarantine",
        "report_records",
        {"broken": True, "file_kind": "orders"},
    ),
    "stream_ledger_state": ("quarantine", "failed_responses", {}),
    "stream_memo_updates": ("review", "memo_outcomes", {"outcome": "held"}),
}


def split_rows_out_of_order(input_dir, table):
    """Shuffle a table's rows and split them into two batches to simulate late-arriving data."""
    rows = read_input_rows(input_dir, table)
    Random(3).shuffle(rows)
    return rows[::2], rows[1::2]


def assert_stored_matches_sql(stored_df, input_dir, query_name):
    expected = sql_rows(input_dir, query_name)
    assert_same_rows(stored_df.select(*expected[0]), [row.values() for row in expected])


def assert_quarantine_count(spark, output_dir, input_dir, job_name):
    if job_name in QUARANTINE_SPECS:
        table, query_name, filters = QUARANTINE_SPECS[job_name]
        expected = sum(
            filters.items() <= row.items() for row in sql_rows(input_dir, query_name)
        )
        assert read_output(spark, output_dir / table).count() == expected > 0


def test_late_edit_merges_two_sessions(spark, tmp_path):
    def make_edits(*minutes):
        return [
            make_edit(minute, "t", "memo", "x", CUTOFF + timedelta(minutes=minute))
            for minute in minutes
        ]

    def ingest_and_get_session_sizes(new_edits):
        append_rows(tmp_path, "ledger_edits", new_edits)
        JOBS["stream_review_sessions"](
            Run(Tables(spark, tmp_path), str(tmp_path / "output"))
        )
        return [
            row.edit_count
            for row in sorted(
                sessions.read_review_sessions(spark, tmp_path / "output").collect()
            )
        ]

    assert ingest_and_get_session_sizes(
        make_edits(0, 100, 105, 110, 115, 125, 130)
    ) == [1, 4, 2]
    assert ingest_and_get_session_sizes(make_edits(120, 125)) == [1, 7]


def test_alert_opens_when_due_and_is_resolved_by_late_shipment(spark, tmp_path):
    def ingest_and_get_alerts(table, new_row):
        append_rows(tmp_path, table, [new_row])
        JOBS["stream_unmatched_alerts"](
            Run(Tables(spark, tmp_path), str(tmp_path / "output"))
        )
        return [
            (row.txn_id, row.alert_state)
            for row in alerts.read_current_alerts(spark, tmp_path / "output").collect()
        ]

    def make_late_shipment(delay_days, total):
        return make_shipment(
            delay_days,
            "A",
            june(1),
            total,
            loaded_at=CUTOFF + timedelta(days=delay_days),
        )

    append_rows(
        tmp_path, "ledger_txns", [make_charge("t", june(1), -1000, loaded_at=CUTOFF)]
    )
    assert ingest_and_get_alerts("order_report", make_late_shipment(7, -5)) == []
    assert ingest_and_get_alerts("order_report", make_late_shipment(8, -5)) == [
        ("t", "open")
    ]
    assert ingest_and_get_alerts("order_report", make_late_shipment(9, -1000)) == [
        ("t", "resolved")
    ]


def test_streaming_job_processes_single_file_exactly_once(spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.001"
    for _ in range(2):
        JOBS["stream_daily_card_totals"](Run(Tables(spark, input_dir), str(tmp_path)))
    assert_stored_matches_sql(
        ledger.read_daily_totals(spark, tmp_path), input_dir, "stream_daily_card_totals"
    )


@pytest.fixture(scope="module")
def expected_changes(awkward, tmp_path_factory):
    tables = [
        table for table, columns in TABLE_SCHEMAS.items() if "loaded_at" in columns
    ]
    pre_cutoff = {
        table: [
            row for row in read_input_rows(awkward, table) if row["loaded_at"] < CUTOFF
        ]
        for table in tables
    }
    old, new = (
        {
            (row["owner_id"], row["txn_id"], row["shipment_id"]): row
            for row in sql_rows(input_dir, "reconcile_memos")
        }
        for input_dir in (
            write_tables(tmp_path_factory.mktemp("early"), **pre_cutoff),
            awkward,
        )
    )
    changes = []
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            change_kind = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            values = (
                snapshot.get(key, {}).get(column)
                for column in ("memo", "match_count")
                for snapshot in (old, new)
            )
            changes.append((*key, change_kind, *values))
    assert {change[3] for change in changes} == {"added", "removed", "changed"}
    return changes


@pytest.mark.parametrize(
    ("name", "output", "fresh", "lagging"),
    [
        (
            "reconcile_incremental",
            "result",
            "reconcile_memos",
            ["ledger_txns", "order_report", "item_report"],
        ),
        (
            "write_back_memos",
            "ledger",
            "write_back_memos",
            ["ledger_txns", "item_report", "order_report"],
        ),
        (
            "approx_distinct_orders",
            "estimates",
            "approx_distinct_orders",
            ["item_report"],
        ),
    ],
)
def test_late_arriving_rows_are_not_dropped(
    spark, awkward, tmp_path, name, output, fresh, lagging
):
    input_dir = write_tables(
        tmp_path / "input",
        **{table: split_rows_out_of_order(awkward, table)[0] for table in lagging},
    )
    JOBS[name](Run(Tables(spark, input_dir), str(tmp_path)))
    for table in lagging:
        append_rows(input_dir, table, split_rows_out_of_order(awkward, table)[1])
        JOBS[name](Run(Tables(spark, input_dir), str(tmp_path)))
        expected_df = QUERIES[fresh](spark, input_dir)
        assert_same_rows(
            read_output(spark, tmp_path / output).select(expected_df.columns),
            expected_df,
        )


def test_refresh_recomputes_only_owners_with_new_rows(spark, tmp_path):
    owner_ids = range(5)
    input_dir = write_tables(
        tmp_path,
        item_report=[line(n, "A", june(1), -5, owner_id=n) for n in owner_ids],
        order_report=[
            make_shipment(n, "A", june(1), -9, owner_id=n) for n in owner_ids
        ],
        ledger_txns=[make_charge(f"t{n}", june(1), -5, owner_id=n) for n in owner_ids],
    )
    JOBS["reconcile_incremental"](Run(Tables(spark, input_dir), str(tmp_path)))
    append_rows(
        input_dir,
        "order_report",
        [make_shipment(9, "A", june(1), -5, owner_id=3, loaded_at=CUTOFF)],
    )
    changes_df = JOBS["reconcile_incremental"](
        Run(Tables(spark, input_dir), str(tmp_path))
    )
    assert_same_rows(
        changes_df.select("txn_id", "change_kind"), [("t3", "removed"), ("t3", "added")]
    )
    refreshed_df = read_output(spark, tmp_path / "intake").where("last_batch = 1")
    assert_same_rows(refreshed_df.select("owner_id"), [(3,)])


@pytest.fixture
def refresh(spark, tmp_path, tmp_path_factory):
    """Refresh the same state directory from a two-line order and its charge, with fixed IDs and load timestamps."""

    def run_refresh(rules=DEFAULT_RULES, title="Pot", approved=False):
        input_dir = write_tables(
            tmp_path_factory.mktemp("books"),
            item_report=[
                line(1, "A", june(1), -1000, title="Tea"),
                line(2, "A", june(1), -2000, title=title),
            ],
            order_report=[make_shipment(1, "A", june(1), -3000)],
            ledger_txns=[make_charge("t", june(1), -3000, approved=approved)],
        )
        changes = refresh_reconciliation(
            str(tmp_path), *Tables(spark, input_dir).books, rules
        ).collect()
        stored_rows = read_output(spark, tmp_path / "result").collect()
        return [row.change_kind for row in changes], [row.memo for row in stored_rows]

    return run_refresh


def test_refresh_applies_rule_changes_and_in_place_updates(refresh):
    milliunit_rules = Rules(memo_units="milliunits")
    assert refresh() == (["added"], ["(2): [1.0, 2.0] -- ['Tea...', 'Pot...']"])
    assert refresh(milliunit_rules) == (
        ["changed"],
        ["(2): [-1000, -2000] -- ['Tea...', 'Pot...']"],
    )
    assert refresh(milliunit_rules, "Pan") == (
        ["changed"],
        ["(2): [-1000, -2000] -- ['Tea...', 'Pan...']"],
    )
    assert refresh(milliunit_rules, "Pan", approved=True) == (["removed"], [])


def test_update_reverted_after_failed_refresh_produces_no_changes(refresh):
    _, original_memos = refresh()
    with patch.object(Snapshot, "upsert", side_effect=OSError), pytest.raises(OSError):
        refresh(title="Pan")
    assert refresh() == ([], original_memos)


def test_original_memo_and_flag_are_restored_when_charge_is_held(spark, tmp_path):
    def run_write_back():
        stored_df = JOBS["write_back_memos"](
            Run(Tables(spark, tmp_path), str(tmp_path))
        )
        return stored_df.select("memo", "flag_color", "outcome")

    original_charge = make_charge("t", june(1), -5, memo="mine", flag_color="blue")
    reports = {
        "item_report": [line(1, "A", june(1), -5)],
        "order_report": [make_shipment(1, "A", june(1), -9)],
    }
    write_tables(tmp_path, **reports, ledger_txns=[original_charge])
    assert_same_rows(run_write_back(), [("No match found", "red", "flagged")])
    append_rows(
        tmp_path,
        "order_report",
        [make_shipment(shipment_id, "A", june(1), -5) for shipment_id in (2, 3)],
    )
    assert_same_rows(run_write_back(), [("mine", "blue", "held")])


@pytest.mark.parametrize(
    "name", ["write_back_memos", "upsert_ledger", "apply_ledger_edits"]
)
def test_ledger_upserts_corrections_and_retains_transactions_missing_from_input(
    spark, tmp_path, name
):
    for load_index, amounts_by_id in enumerate(
        [{"kept": -1, "corrected": -2}, {"corrected": -3}]
    ):
        charges = [
            make_charge(txn_id, june(1), amount)
            for txn_id, amount in amounts_by_id.items()
        ]
        input_dir = write_tables(tmp_path / f"load {load_index}", ledger_txns=charges)
        stored_df = JOBS[name](Run(Tables(spark, input_dir), str(tmp_path)))
    assert_same_rows(
        stored_df.select("txn_id", "amount"), [("kept", -1), ("corrected", -3)]
    )


def test_day_log_deduplicates_batches_and_prunes_files_by_day(spark, tmp_path, capsys):
    log = DayLog(spark, str(tmp_path), "day", "id long, day date")
    for batch_id in (0, 1, 2, 3, 3, 4):
        batch_df = log.add(
            spark.range(10).selectExpr(
                "id", f"DATE '2021-06-01' + {PERIOD_DAYS * batch_id} day"
            ),
            batch_id,
        )
    nearby_df = log.on_days(collect_nearby_days(batch_df, "day", margin=PERIOD_DAYS))
    assert_same_rows(nearby_df.groupBy("batch_id").count(), [(3, 10), (4, 10)])
    assert len({path.rpartition("/")[0] for path in nearby_df.inputFiles()}) == 2
    nearby_df.explain("formatted")
    assert "PushedFilters: [In(day" in capsys.readouterr().out
