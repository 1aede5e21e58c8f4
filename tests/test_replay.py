"""Tests for replaying the memo job at each ledger fetch. All test data is synthetic."""

from datetime import timedelta

from chargetrace.cli import JOBS
from chargetrace.jobs.run import Run
from chargetrace.plans import reconcile
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.sources.tables import Tables
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    make_response_body,
    make_charge,
    make_report_file,
    june,
    make_response,
    read_outbox_updates,
    write_tables,
)

ITEMS_HEADER = "Order Date,Order ID,Title,Item Total\n"
ORDERS_HEADER = "Order Date,Order ID,Shipping Charge,Total Promotions,Total Charged\n"
AMOUNTS = {
    "same": -1000,
    "revised": -2000,
    "lost": -3000,
    "found": -4000,
    "held": -5000,
}


def hours_after_load(hour):
    return LOADED_AT + timedelta(hours=hour)


def items(file_id, hour, *rows):
    text = ITEMS_HEADER + "".join(
        f"6/10/21,{order_id},{title},$1.00\n" for order_id, title in rows
    )
    return make_report_file(file_id, text, modified_at=hours_after_load(hour))


def make_orders_file(file_id, hour, *rows):
    text = ORDERS_HEADER + "".join(
        f"6/10/21,{order_id},0,0,${total}\n" for order_id, total in rows
    )
    return make_report_file(
        file_id, text, "orders.csv", modified_at=hours_after_load(hour)
    )


def make_response_at_hour(response_id, hour, **fields):
    charges = [
        make_charge(txn_id, june(3), amount) for txn_id, amount in AMOUNTS.items()
    ]
    charges += [
        make_charge("too early", june(2), -1000),
        make_charge("approved", june(10), -1000, approved=True),
    ]
    return make_response(
        response_id,
        make_response_body(charges),
        fetched_at=hours_after_load(hour),
        **fields,
    )


FILES = [
    items(1, 0, ("A", "Tea"), ("B", "Pot"), ("C", "Cup"), ("E", "Lid")),
    make_orders_file(2, 2, ("A", 1), ("B", 2), ("C", 3), ("E", 5)),
    items(3, 4, ("A", "Superseded at once")),
    items(4, 4, ("A", "Tea"), ("B", "Pot"), ("B", "Pan"), ("D", "Jug"), ("E", "Lid")),
    make_orders_file(5, 4, ("A", 1), ("B", 2), ("D", 4), ("E", 5), ("E", 5)),
    make_orders_file(6, 7, ("A", 1), ("B", 2), ("D", 4), ("E", 5), ("A", 1)),
    make_orders_file(7, 9, ("A", 9)),
]
# The second fetch has the same timestamp as the first order report, and the third fetch is duplicated.
RESPONSES = [
    make_response_at_hour(10, 1),
    make_response_at_hour(20, 2),
    make_response_at_hour(30, 5),
    make_response_at_hour(30, 5),
    make_response_at_hour(40, 6, http_status=500),
    make_response_at_hour(5, 8),
]
POT_AND_PAN_MEMO = "(2): [1.0, 1.0] -- ['Pot...', 'Pan...']"
NO_MATCH_RESULT = (0, "No match found", "red")


def test_each_run_uses_point_in_time_reports_and_compares_with_last_sent_memo(
    spark, tmp_path
):
    expected_by_run = {
        (20, 1, 2): [
            ("same", 1, "Tea...", None, None, "first"),
            ("revised", 1, "Pot...", None, None, "first"),
            ("lost", 1, "Cup...", None, None, "first"),
            ("found", *NO_MATCH_RESULT, None, "first"),
            ("held", 1, "Lid...", None, None, "first"),
        ],
        (30, 4, 5): [
            ("same", 1, "Tea...", None, "Tea...", "same"),
            ("revised", 1, POT_AND_PAN_MEMO, None, "Pot...", "revised"),
            ("lost", *NO_MATCH_RESULT, "Cup...", "lost"),
            ("found", 1, "Jug...", None, "No match found", "found"),
            ("held", 2, None, None, "Lid...", "held"),
        ],
        (5, 4, 6): [
            ("same", 2, None, None, "Tea...", "held"),
            ("revised", 1, POT_AND_PAN_MEMO, None, POT_AND_PAN_MEMO, "same"),
            ("lost", *NO_MATCH_RESULT, "No match found", "same"),
            ("found", 1, "Jug...", None, "Jug...", "same"),
            ("held", 1, "Lid...", None, "Lid...", "same"),
        ],
    }
    expected = [
        (1, response_id, txn_id, *file_ids, AMOUNTS[txn_id], *outcome)
        for (response_id, *file_ids), rows in expected_by_run.items()
        for txn_id, *outcome in rows
    ]
    folder = write_tables(
        tmp_path, report_files=FILES[::-1], ledger_responses=RESPONSES
    )
    assert_same_rows(reconcile.replay_memo_runs(spark, folder), expected)


def test_rerun_matches_fresh_run_after_late_data_corrections_and_rule_changes(
    spark, tmp_path
):
    def run_replay(name, output_dir, files, rules=DEFAULT_RULES):
        folder = write_tables(
            tmp_path / name, report_files=files, ledger_responses=RESPONSES
        )
        return JOBS["replay_memo_runs"](
            Run(Tables(spark, folder), str(tmp_path / output_dir), rules)
        ).collect()

    run_replay("early", "kept", [*FILES[:3], items(4, 4, ("A", "Misspelt")), FILES[4]])
    rerun_rows, fresh_rows = (
        run_replay(f"{name} input", name, FILES, Rules(memo_units="milliunits"))
        for name in ("kept", "fresh")
    )
    assert_same_rows(rerun_rows, fresh_rows)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/kept/run_log"), fresh_rows)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/kept/skipped_runs"),
        [(1, 10, hours_after_load(1), 1, None)],
    )
    assert read_outbox_updates(tmp_path / "kept") == read_outbox_updates(
        tmp_path / "fresh"
    )
    # The last run held "same" as an ambiguous match, so its update comes from the previous run.
    assert [
        (update["id"], update["memo"], update["flag_color"])
        for update in read_outbox_updates(tmp_path / "kept")
    ] == [
        ("found", "Jug...", None),
        ("held", "Lid...", None),
        ("lost", "No match found", "red"),
        ("revised", "(2): [-1000, -1000] -- ['Pot...', 'Pan...']", None),
        ("same", "Tea...", None),
    ]
