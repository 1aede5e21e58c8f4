"""Boundary conditions and tie-breaking rules, checked against hand-computed results."""

from datetime import date

import pytest

from chargetrace.plans.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    make_charge,
    make_report_file,
    june,
    line,
    make_shipment,
    write_tables,
)


@pytest.fixture
def rows(spark, tmp_path):
    """Return a function that runs a query on the given tables and selects the requested columns."""

    def run_query(name, columns, **tables):
        return QUERIES[name](spark, write_tables(tmp_path, **tables)).select(
            columns.split()
        )

    return run_query


def test_combined_charges_pair_unmatched_shipments_from_two_orders_within_five_days(
    rows,
):
    specs = [
        (1, "A", 5, -300),
        (2, "B", 15, -700),
        (3, "C", 4, -700),
        (4, "D", 16, -700),
        (5, "A", 10, -700),
    ]
    specs += [
        (6, None, 10, -700),
        (7, "E", 10, -500),
        (8, "F", 10, -500),
        (9, "G", 10, -400),
        (10, "H", 10, -600),
    ]
    specs += [(11, "I", 10, -1100), (12, "J", 10, 100), (13, "K", 10, -800)]
    result = rows(
        "combined_charges",
        "txn_id first_shipment_id second_shipment_id first_total second_total pair_count",
        order_report=[
            make_shipment(shipment_id, order_id, june(day), total)
            for shipment_id, order_id, day, total in specs
        ],
        ledger_txns=[
            make_charge("open", june(10), -1000),
            make_charge("pays 9", june(15), -400, approved=True),
            make_charge("matched", june(10), -800),
        ],
    )
    assert_same_rows(
        result, [("open", 1, 2, -300, -700, 2), ("open", 7, 8, -500, -500, 2)]
    )


def test_near_misses_match_within_100_milliunits_and_five_days(rows):
    cases = {
        "100 off": [(10, -100)],
        "101 off": [(10, -101), (10, 101)],
        "five days": [(15, 100), (4, 1)],
        "six days": [(16, 1)],
        "exact": [(5, 0), (10, 1)],
        "by amount": [(10, 20), (5, -10)],
        "by days": [(8, 10), (11, -10)],
        "by id": [(11, 10), (9, -10)],
    }
    amounts = {name: -10_000 * i for i, name in enumerate(cases, 1)}
    shipments = [
        make_shipment(i - amounts[name], "A", june(day), amounts[name] - difference)
        for name, candidates in cases.items()
        for i, (day, difference) in enumerate(candidates)
    ]
    charges = [make_charge(name, june(10), amount) for name, amount in amounts.items()]
    columns = "txn_id difference lag_days candidate_count"
    expected = [
        ("100 off", -100, 0, 1),
        ("five days", 100, -5, 1),
        ("by amount", -10, 5, 2),
    ]
    expected += [("by days", -10, -1, 2), ("by id", 10, -1, 2)]
    assert_same_rows(
        rows("near_miss_matches", columns, order_report=shipments, ledger_txns=charges),
        expected,
    )


def test_refunds_match_latest_line_within_90_day_lookback(rows):
    purchases = [
        (1, -90, -1),
        (2, -91, -2),
        (3, 0, -3),
        (4, 1, -4),
        (5, -9, -5),
        (7, -2, -5),
        (6, -2, -5),
    ]
    refunds = [
        make_charge(f"r{amount}", june(0), amount, approved=amount == 3)
        for amount in range(6)
    ]
    result = rows(
        "refund_matches",
        "txn_id candidate_count line_id days_since_order",
        item_report=[
            line(line_id, "A", june(day), total) for line_id, day, total in purchases
        ],
        ledger_txns=[
            *refunds,
            make_charge("transfer", june(0), 1, transfer_transaction_id="x"),
        ],
    )
    matched = [("r1", 1, 1, 90), ("r3", 1, 3, 0), ("r5", 3, 6, 2)]
    assert_same_rows(result, [*matched, ("r2", 0, None, None), ("r4", 0, None, None)])


def test_uncharged_shipments_report_first_applicable_cause(rows):
    totals = [
        (1, "A", -10),
        (2, "B", -20),
        (3, "C", -31),
        (4, "C", -42),
        (5, "D", -50),
        (6, "E", 0),
        (7, "F", -70),
    ]
    charges = [
        (15, -10, "SHOP Card"),
        (16, -20, "SHOP Card"),
        (5, -31, "Cash"),
        (5, -73, "SHOP Card"),
    ]
    charges += [(30, -42, "SHOP Card"), (4, -50, "Cash"), (5, -70, "SHOP Card")]
    result = rows(
        "uncharged_shipments",
        "shipment_id likely_cause",
        order_report=[
            make_shipment(shipment_id, order_id, june(10), total)
            for shipment_id, order_id, total in totals
        ],
        ledger_txns=[
            make_charge(str(amount), june(day), amount, account_name=account)
            for day, amount, account in charges
        ],
    )
    assert_same_rows(
        result,
        [
            (2, "other_date"),
            (3, "other_account"),
            (4, "whole_order"),
            (5, "not_charged"),
        ],
    )


def test_duplicate_charges_allow_one_day_gaps_and_count_shipments_within_five_days(
    rows,
):
    charge_days = {"c": 10, "a": 11, "b": 12, "alone": 14, "y": 16, "x": 16}
    result = rows(
        "duplicate_charges",
        "first_date last_date charge_count first_txn_id shipment_count excess_count",
        order_report=[
            make_shipment(day, "A", june(day), -5) for day in (4, 5, 17, 18, 21, 22)
        ],
        ledger_txns=[
            make_charge(txn_id, june(day), -5) for txn_id, day in charge_days.items()
        ],
    )
    assert_same_rows(
        result, [(june(10), june(12), 3, "a", 2, 1), (june(16), june(16), 2, "x", 3, 0)]
    )


def test_recurring_charges_require_75_percent_of_gaps_between_27_and_33_days(rows):
    days_by_payee = {
        "edges": [0, 27, 60, 60],
        "26": [0, 26, 56],
        "34": [0, 34, 64],
        "two dates": [0, 30, 30],
        "three of four": [0, 30, 60, 90, 91],
        "two of three": [0, 30, 60, 61],
    }
    charges = [
        make_charge(f"{payee}{i}", june(day), -len(payee), payee_name=payee)
        for payee, days in days_by_payee.items()
        for i, day in enumerate(days)
    ]
    columns = "payee_name date_count monthly_gaps has_order"
    result = rows(
        "recurring_charges",
        columns,
        order_report=[make_shipment(1, "A", None, -5)],
        ledger_txns=charges,
    )
    assert_same_rows(result, [("edges", 3, 2, True), ("three of four", 5, 3, False)])


def test_dry_run_flags_only_manual_edits_as_lost(rows):
    splits = [{"amount": -2, "memo": "Item 2"}, {"amount": -3, "memo": "Item 3"}]
    result = rows(
        "dry_run_diff",
        "txn_id new_memo new_flag old_split_count new_split_count loses_input",
        item_report=[
            line(1, "A", june(1), -1),
            line(2, "B", june(1), -2),
            line(3, "B", june(1), -3),
        ],
        order_report=[
            make_shipment(1, "A", june(1), -1),
            make_shipment(2, "B", june(1), -5),
        ],
        ledger_txns=[
            make_charge("done", june(1), -5, memo="(2 items)", subtransactions=splits),
            make_charge("flagged", june(1), -9, flag_color="red", subtransactions=[]),
            make_charge(
                "reordered", june(1), -5, memo="(2 items)", subtransactions=splits[::-1]
            ),
            make_charge("blank", june(1), -1, memo="  "),
            make_charge("typed", june(1), -9, memo="mine"),
            make_charge("coloured", june(1), -1, memo="Item 1", flag_color="blue"),
        ],
    )
    safe_updates = [
        ("blank", "Item 1", None, 0, 0, False),
        ("coloured", "Item 1", None, 0, 0, False),
    ]
    destructive_updates = [
        ("reordered", "(2 items)", None, 2, 2, True),
        ("typed", None, "red", 0, 0, True),
    ]
    assert_same_rows(result, safe_updates + destructive_updates)


def test_report_coverage_merges_adjacent_periods_and_detects_one_day_gaps(rows):
    names = [
        "01-Jul-2021_to_10-Jul-2021.csv",
        "11-Jul-2021_to_20-Jul-2021 (1).csv",
        "22-Jul-2021_to_22-Jul-2021.csv",
    ]
    names += [
        "21-JUL-2021_to_21-Jul-2021.csv",
        "21-Jul-2021_to_21-Jul-2021.txt",
        "30-Jul-2021_to_21-Jul-2021.csv",
    ]
    files = [
        make_report_file(file_id, None, name)
        for file_id, name in enumerate([*names, names[0]])
    ]
    result = rows(
        "report_coverage_gaps",
        "first_day day_count covered file_count",
        report_files=files,
    )
    intervals = [(1, 20, True, 3), (21, 1, False, 0), (22, 1, True, 1)]
    assert_same_rows(result, [(date(2021, 7, day), *rest) for day, *rest in intervals])


def test_transfer_audit_reports_first_applicable_verdict_per_leg(rows):
    legs = {
        "a": (5, "b", "paired"),
        "b": (-5, "a", "paired"),
        "c": (5, "d", "unequal"),
        "d": (-4, "c", "unequal"),
        "e": (9, "a", "one_way"),
        "f": (0, "f", "missing_leg"),
        "g": (5, "abroad", "missing_leg"),
        "h": (5, None, "payee_only"),
        "i": (-5, "h", "one_way"),
    }
    ledger = [
        make_charge(
            txn_id,
            june(amount),
            amount,
            transfer_transaction_id=counterpart_id,
            payee_name="Transfer : Cash",
        )
        for txn_id, (amount, counterpart_id, _) in legs.items()
    ]
    ledger += [
        make_charge("abroad", june(1), -5, transfer_transaction_id="g", owner_id=2)
    ]
    ledger += [make_charge("lower case", june(1), -5, payee_name="transfer")]
    expected = [(txn_id, verdict) for txn_id, (*_, verdict) in legs.items()] + [
        ("abroad", "missing_leg")
    ]
    assert_same_rows(
        rows("transfer_audit", "txn_id verdict", ledger_txns=ledger), expected
    )


def test_unexplained_charges_break_nearest_total_ties_by_lower_sum(rows):
    amounts = {"three lines": -1110, "four lines": -11110, "between": -55}
    charges = [
        make_charge(txn_id, date(2021, 5, 21), amount)
        for txn_id, amount in amounts.items()
    ]
    result = rows(
        "unexplained_charges",
        "txn_id pool_size nearest_total difference",
        item_report=[line(power, "A", june(1), -(10**power)) for power in range(1, 5)]
        + [line(9, "A", june(1), "N/A")],
        ledger_txns=[
            *charges,
            make_charge("41 days", date(2021, 5, 20), -7),
            make_charge("no pool", june(1), -7, owner_id=2),
        ],
    )
    assert_same_rows(
        result,
        [
            ("four lines", 4, -11100, -10),
            ("between", 4, -100, 45),
            ("no pool", 0, None, None),
        ],
    )


def test_lookback_uses_latest_30_lines_in_15_day_window(rows):
    boundary_lines = [line(1, "A", june(1), -1), line(2, "B", june(0), -2)]
    boundary_lines += [line(3, None, june(15), -4), line(4, "D", june(16), -8)]
    oversized_pool = [line(line_id, "C", june(50), "N/A") for line_id in range(10, 39)]
    oversized_pool += [line(40, "C", june(49), -16), line(41, "C", june(49), -32)]
    charges = [
        make_charge(f"t{amount}", june(15), -amount) for amount in (1, 2, 4, 5, 8)
    ]
    charges += [make_charge(f"t{amount}", june(50), -amount) for amount in (16, 32)]
    columns = "txn_id line_ids order_count"
    result = rows(
        "explain_charges_lookback",
        columns,
        item_report=boundary_lines + oversized_pool,
        ledger_txns=charges,
    )
    assert_same_rows(
        result, [("t1", "1", 1), ("t4", "3", 0), ("t5", "1,3", 1), ("t16", "40", 1)]
    )


def test_shipment_matching_charges_ten_days_apart_is_assigned_once(rows):
    charge_specs = {
        "first": (5, -1),
        "rival": (15, -1),
        "early": (5, -2),
        "apart": (16, -2),
        "none": (5, -3),
    }
    shipment_specs = [
        (1, 10, -1),
        (4, 10, -2),
        (3, 0, -2),
        (2, -1, -2),
        (5, 11, -2),
        (6, 17, -2),
    ]
    result = rows(
        "assign_one_to_one",
        "txn_id link_count shipment_id lag_days",
        order_report=[
            make_shipment(shipment_id, "A", june(day), total)
            for shipment_id, day, total in shipment_specs
        ],
        ledger_txns=[
            make_charge(txn_id, june(day), amount)
            for txn_id, (day, amount) in charge_specs.items()
        ],
    )
    assigned = [("first", 1, 1, -5), ("early", 2, 3, 5), ("apart", 2, 6, -1)]
    assert_same_rows(
        result, [*assigned, ("rival", 1, None, None), ("none", 0, None, None)]
    )
