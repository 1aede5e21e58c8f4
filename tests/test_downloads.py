"""Tests for reading download folders with all columns and fields. All files and responses are synthetic."""

import json
import os
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from chargetrace.cli import JOBS, main
from chargetrace.errors import InputError
from chargetrace.jobs.run import Run
from chargetrace.plans import orders, reconcile
from chargetrace.rules import Rules
from chargetrace.sources.reports import ReportOptions
from chargetrace.sources.store import read_output
from chargetrace.sources.tables import Inputs, Tables
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    make_response_body,
    make_charge,
    make_report_file,
    make_edit,
    june,
    line,
    make_response,
    run_with_interruptions,
    read_outbox_updates,
    make_shipment,
    write_tables,
)

ITEMS_HEADER = "Order Date,Order ID,Title,Item Total\n"
ORDERS_HEADER = "Order Date,Order ID,Shipping Charge,Total Promotions,Total Charged\n"
MAY_ITEMS_CSV = (
    ITEMS_HEADER
    + "5/3/21,A,Tea,$1.00\n5/30/21,B,Pot,$2.00\n5/30/21,B,Cancelled,$9.00\n"
)
JUNE_ITEMS_CSV = (
    ITEMS_HEADER + "5/30/21,B,Pot,$2.00\n6/7/21,C,Cup,$3.00\n6/7/21,C,Saucer,$4.00\n"
)


def write_item_downloads(path, *csv_texts):
    """Write item reports to a new folder, oldest first, and return its path."""
    path.mkdir()
    for index, csv_text in enumerate(csv_texts):
        (path / f"{index}.csv").write_text(csv_text)
        os.utime(path / f"{index}.csv", (0, 1000 * (index + 1)))
    return str(path)


def test_reads_all_files_in_folder_and_deduplicates_orders(spark, tmp_path):
    inputs = Inputs(
        paths={
            "item_report": write_item_downloads(
                tmp_path / "items", MAY_ITEMS_CSV, JUNE_ITEMS_CSV
            )
        }
    )
    expected = [
        ("A", "(1) 1.0; Tea..."),
        ("B", "(1) 2.0; Pot..."),
        ("C", "(2) 3.0; 4.0; Cup...; Saucer..."),
    ]
    assert_same_rows(
        orders.order_digest(spark, inputs).select("order_id", "memo"), expected
    )
    assert Tables(spark, inputs).lines.select("line_id").distinct().count() == 4


def test_newest_only_reads_latest_file_and_lists_skipped_files(spark, tmp_path, capsys):
    items_dir = write_item_downloads(tmp_path / "items", MAY_ITEMS_CSV, JUNE_ITEMS_CSV)
    main(
        [
            "job",
            "order_digest",
            f"--items={items_dir}",
            "--newest-only",
            f"--output={tmp_path}",
        ]
    )
    assert json.loads(capsys.readouterr().out)["older_files/item_report"]["rows"] == 1
    assert (
        read_output(spark, tmp_path / "older_files/item_report").first().file_name
        == "0.csv"
    )
    assert_same_rows(
        read_output(spark, tmp_path / "digest").select("order_id"), [("B",), ("C",)]
    )


@pytest.mark.parametrize("newest_only", [False, True])
def test_reports_break_mtime_ties_by_path(spark, tmp_path, newest_only):
    # The last file sorts last by path but has an earlier modification time.
    for index, mtime in enumerate([2000] * 8 + [1000]):
        path = tmp_path / f"{index}.csv"
        path.write_text(f"{ITEMS_HEADER}6/1/21,A,Version {index},$1.00\n")
        os.utime(path, (0, mtime))
    inputs = Inputs(
        paths={"item_report": str(tmp_path)},
        reports=ReportOptions(newest_only=newest_only),
    )
    assert [row.title for row in Tables(spark, inputs).lines.collect()] == ["Version 7"]


def test_ledger_files_break_mtime_ties_by_path(spark, tmp_path):
    for index in range(8):
        path = tmp_path / f"{index}.json"
        path.write_text(
            json.dumps(
                {
                    "data": {
                        "transactions": [
                            {"id": "t", "date": "2021-06-01", "amount": index}
                        ]
                    }
                }
            )
        )
        os.utime(path, (0, 2000))
    ledger_df = Tables(spark, Inputs(paths={"ledger_txns": str(tmp_path)})).ledger
    assert [row.amount for row in ledger_df.collect()] == [7]


def test_landed_reports_and_responses_break_mtime_ties_by_path(spark, tmp_path):
    landing_dir = tmp_path / "landed/7"
    landing_dir.mkdir(parents=True)
    # The last files sort last by path but have an earlier modification time.
    for index, mtime in enumerate([2000] * 8 + [1000]):
        file_contents = {
            f"items{index}.csv": f"{ITEMS_HEADER}6/1/21,A,Version {index},$1.00\n",
            f"orders{index}.csv": f"{ORDERS_HEADER}6/1/21,A,0,0,${index}\n",
            f"ledger{index}.json": make_response_body(
                [make_charge("t", june(1), -1000 * index)]
            ),
        }
        for file_name, text in file_contents.items():
            (landing_dir / file_name).write_text(text)
            os.utime(landing_dir / file_name, (0, mtime))
    inputs = Inputs(
        str(write_tables(tmp_path)),
        dict.fromkeys(["report_files", "ledger_responses"], str(landing_dir)),
    )

    def run_job(name):
        return JOBS[name](Run(Tables(spark, inputs), str(tmp_path / name)))

    assert_same_rows(
        run_job("latest_snapshot").select("owner_id", "file_name", "file_count"),
        [(7, "orders7.csv", 18)],
    )
    matches_df = reconcile.reconcile_landed_files(spark, inputs)
    assert_same_rows(matches_df.select("amount", "memo"), [(-7000, "Version 7...")])
    run_job("replay_memo_runs")
    assert [
        update["memo"] for update in read_outbox_updates(tmp_path / "replay_memo_runs")
    ] == ["Version 7..."]
    for _ in range(2):
        assert_same_rows(
            run_job("merge_report_history").select("title", "file_count"),
            [("Version 7", 9)],
        )
        assert_same_rows(run_job("upsert_ledger").select("amount"), [(-7000,)])


def test_reads_report_with_alternate_header_style_and_all_columns(spark, tmp_path):
    csv_text = (
        "Order-Date,orderID,Title,Item Total,Gift Amount\n6/1/21,A,Tea,$1.00,$0.25\n"
    )
    paths = {"item_report": write_item_downloads(tmp_path / "items", csv_text)}
    with pytest.raises(InputError, match="has the columns"):
        Tables(spark, Inputs(paths=paths)).read("item_report")
    row = Tables(
        spark, Inputs(paths=paths, reports=ReportOptions("snake", all_columns=True))
    ).lines.first()
    assert (row.order_date, row.order_id, row.item_total, row.gift_amount) == (
        june(1),
        "A",
        -1000,
        -250,
    )


def test_loads_all_report_columns_and_counts_rejected_input(spark, tmp_path):
    files = [
        make_report_file(
            1,
            "Order-Date,Order ID,Title,Item Total,Title,Owner ID\n6/1/21,A,Tea,$1.00,Green,me\nbroken\n",
        ),
        make_report_file(
            2,
            "title,item total,order id,order date,Ship Date\nPot,N/A,B,6/2/21,6/3/21\n",
        ),
        make_report_file(3, "a,b\n1,2\n"),
    ]
    inputs = Inputs(
        str(write_tables(tmp_path, report_files=files)), reports=ReportOptions("runs")
    )
    run = Run(Tables(spark, inputs), str(tmp_path / "output"))
    summary_df = JOBS["load_all_report_columns"](run).drop(
        "owner_id", "file_name", "file_kind", "money_columns"
    )
    assert_same_rows(
        summary_df, [(1, 1, 6, ["order_date"]), (2, 1, 5, ["order_date", "ship_date"])]
    )
    columns = ["title", "title 5", "owner_id 6", "item_total", "ship_date"]
    items_df = read_output(spark, tmp_path / "output/items").select(columns)
    assert_same_rows(
        items_df,
        [("Tea", "Green", "me", -1000, None), ("Pot", None, None, None, june(3))],
    )
    assert [
        run.report[name]["rows"] for name in ("orders", "skipped_files", "quarantine")
    ] == [0, 1, 1]


def test_backfill_updates_include_all_fetched_fields(spark, tmp_path):
    files = [
        make_report_file(1, MAY_ITEMS_CSV),
        make_report_file(2, JUNE_ITEMS_CSV + "6/7/21,C,Gift,N/A\n"),
        make_report_file(3, ORDERS_HEADER + "5/3/21,A,0,0,$1.00\n6/7/21,C,0,0,$7.00\n"),
        make_report_file(
            4, ORDERS_HEADER + "5/30/21,B,0,0,$1.00\n6/7/21,C,0,0,$7.00\n"
        ),
    ]
    extra_fields = r'"n": "12", "t": "true", "big": 123456789012345678901234567890, "rate": 1.50, "none": null, "a\"b.c": [],'
    extra_fields += r' "fine": [0.12345678901234567890123, -1e400], "like": [0,"1.5"], "cut": ["[0,", "\\", "[0,\"7\"]"],'
    extra_fields += r' "nested": {"memo": "stays", "list": [1, "é\n", null, {"x": false}]}, "text": "{\"a\": 1}", "amount"'
    day = date(2021, 6, 8)
    latest_body = make_response_body(
        [
            make_charge("c", day, -7000, flag_color="blue"),
            make_charge("red", day, -5),
            make_charge("held", day, -1000),
        ]
    )
    latest_body = latest_body.replace('"amount"', extra_fields)
    responses = [
        make_response(
            1,
            make_response_body(
                [make_charge("c", day, -1), make_charge("done", day, -1)]
            ),
        ),
        make_response(4, latest_body[:-1]),
    ]
    responses += [
        make_response(
            2, make_response_body([make_charge("done", day, -1, approved=True)])
        ),
        *[make_response(3, latest_body)] * 2,
    ]
    tables = Tables(
        spark, write_tables(tmp_path, report_files=files, ledger_responses=responses)
    )
    run = Run(tables, str(tmp_path / "output"), Rules(memo_units="milliunits"))
    outcomes_df = JOBS["backfill_ledger_updates"](run)

    memo = "(3): [-3000, -4000, nan] -- ['Cup...', 'Saucer...', 'Gift...']"
    matched, unmatched, _ = json.loads(latest_body, parse_float=Decimal)["data"][
        "transactions"
    ]
    flagged = unmatched | {"memo": "No match found", "flag_color": "red"}
    assert read_outbox_updates(tmp_path / "output") == [
        matched | {"memo": memo, "flag_color": None},
        flagged,
    ]
    assert_same_rows(
        outcomes_df.where("match_count > 1"),
        [(1, "held", 3, day, -1000, 2, None, None, None, None)],
    )
    assert_same_rows(reconcile.backfill_ledger_updates(spark, tmp_path), outcomes_df)
    assert run.report["failed_responses"]["rows"] == run.report["held"]["rows"] == 1


def test_rebased_updates_contain_only_unedited_fields(spark, tmp_path):
    edits = [
        ("typed", "memo", "mine"),
        ("undone", "memo", "mine"),
        ("undone", "memo", None),
        ("empty", "memo", ""),
    ]
    edits += [("approved", "approved", "true"), ("invalid", "approved", "yes")]
    flags = {txn_id: None for txn_id, *_ in edits} | {"typed": "blue"}
    folder = write_tables(
        tmp_path,
        item_report=[line(1, "A", june(1), -5)],
        order_report=[make_shipment(1, "A", june(1), -5)],
        ledger_txns=[
            make_charge(txn_id, june(1), -5, flag_color=flag)
            for txn_id, flag in flags.items()
        ],
        ledger_edits=[
            make_edit(i, *edit, LOADED_AT + timedelta(hours=i))
            for i, edit in enumerate(edits)
        ],
    )
    JOBS["rebase_memo_updates"](Run(Tables(spark, folder), str(tmp_path)))
    memo_updates = [
        {"id": txn_id, "memo": "Item 1..."} for txn_id in ("invalid", "undone")
    ]
    assert read_outbox_updates(tmp_path) == [
        memo_updates[0],
        {"id": "typed", "flag_color": None},
        memo_updates[1],
    ]
    conflicts_df = read_output(spark, tmp_path / "conflicts").select(
        "txn_id", "final_value"
    )
    assert_same_rows(conflicts_df, [("typed", "mine"), ("empty", "")])


@pytest.mark.parametrize("name", ["build_payloads", "reconcile_memos"])
def test_outbox_has_no_duplicates_after_interruptions_and_reruns(
    spark, awkward, tmp_path, name
):
    run = Run(Tables(spark, awkward), str(tmp_path))
    assert run_with_interruptions(lambda: JOBS[name](run), at_most=1) == 1
    id_counts = Counter(update["id"] for update in read_outbox_updates(tmp_path))
    assert (
        set(id_counts.values()) == {1}
        and len(id_counts) == run.report["updated_transactions"]
    )
    assert (
        spark.read.json(f"{tmp_path}/updates").count() == run.report["updates"]["rows"]
    )
