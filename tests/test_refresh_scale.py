"""Tests that an incremental refresh detects changed owners without shuffling or repeatedly scanning input rows."""

from datetime import datetime
from random import Random

from chargetrace.incremental import intake
from chargetrace.incremental.reconciliation import refresh_reconciliation
from chargetrace.rules import DEFAULT_RULES
from chargetrace.session import settings
from chargetrace.sources.store import read_output
from chargetrace.sources.tables import Tables
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    make_charge,
    june,
    line,
    count_rows_read,
    make_shipment,
    measure_shuffle_bytes,
    write_tables,
)

LATE_ARRIVAL_TIME = datetime(2021, 8, 1)


def set_up_late_shipment(spark, folder, num_owners, lines_per_owner):
    """Create tables with an unmatched charge per owner and a late-arriving match for owner 3. Titles are random."""
    random_bytes = Random(1).randbytes
    late_shipment = make_shipment(
        num_owners, "A", june(1), -5, owner_id=3, loaded_at=LATE_ARRIVAL_TIME
    )
    lines = [
        line(
            n, "A", june(1), -5, owner_id=n % num_owners, title=random_bytes(250).hex()
        )
        for n in range(num_owners * lines_per_owner)
    ]
    write_tables(
        folder,
        item_report=lines,
        order_report=[
            late_shipment,
            *(
                make_shipment(n, "A", june(1), -9, owner_id=n)
                for n in range(num_owners)
            ),
        ],
        ledger_txns=[
            make_charge(f"t{n}", june(1), -5, owner_id=n) for n in range(num_owners)
        ],
    )
    return Tables(spark, folder).books


def test_refresh_does_not_shuffle_lines_of_unchanged_owners(spark, tmp_path):
    refresh_args = (
        str(tmp_path),
        *set_up_late_shipment(spark, tmp_path, 100, 50),
        DEFAULT_RULES,
    )
    refresh_reconciliation(*refresh_args, LATE_ARRIVAL_TIME)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffle_bytes(
                spark, lambda: refresh_reconciliation(*refresh_args).collect()
            )
            < 100 * 50 * 500 / 10
        )


def test_hash_collision_with_changed_owner_leaves_other_owners_unchanged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(intake, "MARK_WORDS", 1)
    refresh_args = (
        str(tmp_path),
        *set_up_late_shipment(spark, tmp_path, 1000, 1),
        DEFAULT_RULES,
    )
    refresh_reconciliation(*refresh_args, LATE_ARRIVAL_TIME)
    changes = refresh_reconciliation(*refresh_args)
    assert_same_rows(
        changes.select("txn_id", "change_kind"), [("t3", "removed"), ("t3", "added")]
    )
    stored = read_output(spark, tmp_path / "result").select("owner_id", "match_count")
    assert_same_rows(stored, [(n, int(n == 3)) for n in range(1000)])


def test_initial_run_scans_tables_once_and_incremental_run_twice(spark, tmp_path):
    rows_per_table = 1000
    write_tables(
        tmp_path,
        item_report=[line(n, "A", june(1), -5) for n in range(rows_per_table)],
        order_report=[
            make_shipment(
                n,
                "A",
                june(1),
                -n,
                loaded_at=LATE_ARRIVAL_TIME if n == 5 else LOADED_AT,
            )
            for n in range(rows_per_table)
        ],
        ledger_txns=[
            make_charge(f"t{n}", june(1), -5, approved=n > 0)
            for n in range(rows_per_table)
        ],
    )
    refresh_args = str(tmp_path), *Tables(spark, tmp_path).books, DEFAULT_RULES
    assert (
        3 * rows_per_table
        <= count_rows_read(
            spark, lambda: refresh_reconciliation(*refresh_args, LATE_ARRIVAL_TIME)
        )
        < 3.5 * rows_per_table
    )
    assert (
        6 * rows_per_table
        <= count_rows_read(spark, lambda: refresh_reconciliation(*refresh_args))
        < 6.5 * rows_per_table
    )


def test_refresh_handles_nulls_and_duplicate_rows(spark, tmp_path):
    duplicate_charge = make_charge("twice", june(1), -5)
    write_tables(
        tmp_path,
        item_report=[line(1, "A", june(1), -5, title=None), line(2, None, None, None)],
        order_report=[
            make_shipment(1, "A", june(1), -9),
            make_shipment(2, "A", june(1), -5, loaded_at=LATE_ARRIVAL_TIME),
        ],
        ledger_txns=[
            duplicate_charge,
            duplicate_charge,
            make_charge("no amount", june(1), None, loaded_at=LATE_ARRIVAL_TIME),
            make_charge(
                "no owner", june(1), -5, owner_id=None, loaded_at=LATE_ARRIVAL_TIME
            ),
            make_charge(
                "no approval", june(1), -5, approved=None, loaded_at=LATE_ARRIVAL_TIME
            ),
        ],
    )
    refresh_args = str(tmp_path), *Tables(spark, tmp_path).books, DEFAULT_RULES
    refresh_reconciliation(*refresh_args, LATE_ARRIVAL_TIME)
    assert_same_rows(
        refresh_reconciliation(*refresh_args).select(
            "txn_id", "change_kind", "new_memo"
        ),
        [
            ("twice", "removed", None),
            ("twice", "added", "..."),
            ("no amount", "added", "No match found"),
        ],
    )
