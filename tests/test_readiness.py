"""Tests for readiness checks on the latest report downloads and ledger fetches. All test data is synthetic."""

from datetime import datetime, timedelta

from chargetrace.plans.ledger import ledger_fetch_plan
from chargetrace.plans.reports import snapshot_audit
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    make_response_body,
    make_charge,
    make_report_file,
    june,
    make_response,
    write_tables,
)

ITEMS_HEADER = "Order Date,Order ID,Title,Item Total\n"
ORDERS_HEADER = "Order Date,Order ID,Shipping Charge,Total Promotions,Total Charged\n"
TEA = "6/10/21,A,Tea,$1.00\n"
POT = "6/11/21,B,Pot,$2.00\n"
CUP = "6/11/21,B,Cup,$2.00\n"


def test_snapshot_audit_assigns_first_applicable_verdict_to_latest_report(
    spark, tmp_path
):
    # owner_id -> ([(hour, file text), ...], (verdict, record_count, last_order_date, better_file_id))
    cases = {
        1: ([(1, TEA), (2, f"broken\n{TEA}{POT}")], ("sound", 2, june(11), None)),
        2: ([(1, POT), (2, POT), (3, TEA)], ("stale", 1, june(10), 21)),
        3: ([(1, TEA), (2, "")], ("stale", 0, None, 30)),
        4: ([(1, POT), (2, f'{POT}6/12/21,C,"Li')], ("cut_off", 1, june(11), 40)),
        5: ([(1, TEA), (2, f"{POT}6/12/21,C")], ("cut_off", 1, june(11), None)),
        6: ([(2, POT), (2, CUP)], ("tied", 1, june(11), None)),
        7: ([(1, CUP), (1, TEA), (2, POT), (2, POT)], ("sound", 1, june(11), None)),
    }
    files = [
        make_report_file(
            10 * owner_id + i,
            ITEMS_HEADER + text,
            owner_id=owner_id,
            modified_at=LOADED_AT + timedelta(hours=hour),
        )
        for owner_id, (snapshots, _) in cases.items()
        for i, (hour, text) in enumerate(snapshots)
    ]
    files += [
        make_report_file(98, ORDERS_HEADER, "orders.csv"),
        make_report_file(99, "a,b\n1,2\n"),
    ]
    expected = [
        (owner_id, "items", 10 * owner_id + len(snapshots) - 1, *outcome)
        for owner_id, (snapshots, outcome) in cases.items()
    ]
    columns = "owner_id report_kind file_id verdict record_count last_order_date better_file_id".split()
    result = snapshot_audit(spark, write_tables(tmp_path, report_files=files)).select(
        columns
    )
    assert_same_rows(result, [*expected, (1, "orders", 98, "sound", 0, None, None)])


def test_fetch_must_cover_seven_days_before_to_five_days_after_orders(spark, tmp_path):
    # The June 1 order has no line items, so it cannot produce a memo.
    texts = [
        ITEMS_HEADER + TEA + POT,
        ORDERS_HEADER + "6/1/21,Z,0,0,$9\n6/10/21,A,0,0,$1\n6/11/21,B,0,0,$2\n",
    ]
    files = [
        make_report_file(10 * owner + i, text, owner_id=owner)
        for owner in range(1, 6)
        for i, text in enumerate(texts)
    ]
    after_window = datetime(2021, 6, 17)
    within_window = datetime(2021, 6, 16, 23, 59)
    charges = [
        make_charge("missed", june(3), -1),
        make_charge("too early", june(2), -1),
        make_charge("fetched again", june(4), -1),
    ]
    charges += [
        make_charge("approved", june(3), -1, approved=True),
        make_charge("cash", june(3), -1, account_name="Cash"),
    ]
    responses = [
        make_response(1, "{", owner_id=1),
        make_response(
            2, make_response_body(charges), owner_id=2, fetched_at=within_window
        ),
        *[
            make_response(
                3,
                make_response_body(charges[2:3]),
                owner_id=2,
                fetched_at=after_window,
                since_date=june(4),
            )
        ]
        * 2,
        make_response(4, make_response_body([]), owner_id=3, fetched_at=within_window),
        make_response(
            5,
            make_response_body([]),
            owner_id=4,
            fetched_at=after_window,
            since_date=june(3),
        ),
        make_response(
            6, make_response_body(charges), owner_id=5, fetched_at=after_window
        ),
        make_response(7, None, owner_id=5, http_status=503, since_date=june(30)),
        make_response(8, make_response_body(charges), owner_id=6),
    ]
    expected = [
        (1, None, None, None, "first_fetch", 0),
        (2, 3, june(4), after_window, "reach_back", 1),
        (3, 4, None, within_window, "fetch_again", 0),
        (4, 5, june(3), after_window, "none", 0),
        (5, 6, None, after_window, "none", 0),
    ]
    result = ledger_fetch_plan(
        spark, write_tables(tmp_path, report_files=files, ledger_responses=responses)
    )
    assert_same_rows(
        result, [(owner_id, june(3), june(16), *rest) for owner_id, *rest in expected]
    )
